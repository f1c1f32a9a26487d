WITH d AS (SELECT DISTINCT * FROM sale_records),
c AS (SELECT * FROM customer_batches WHERE batch_id = 1
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST) = 1)
SELECT d.sale_id, d.customer_id, d.amount, d.updated_at, d.ingested_at, c.name, c.segment
FROM d JOIN c ON c.customer_id = d.customer_id
