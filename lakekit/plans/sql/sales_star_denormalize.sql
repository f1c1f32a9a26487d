WITH d AS (SELECT DISTINCT * FROM sale_records),
c AS (SELECT * FROM customer_batches QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY updated_at DESC, extracted_at DESC, name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST) = 1)
SELECT d.sale_id, d.sale_date, d.amount, d.channel, d.updated_at, p.name AS product_name, p.category,
       c.name AS customer_name, c.city, c.state AS customer_state
FROM d JOIN products p ON p.product_id = d.product_id JOIN c ON c.customer_id = d.customer_id
