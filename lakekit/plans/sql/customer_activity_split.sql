WITH c AS (SELECT DISTINCT customer_id FROM customer_batches WHERE batch_id = 6),
s AS (SELECT customer_id, count(*) AS n FROM sale_records WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, s.n IS NOT NULL AS has_sales, coalesce(s.n, 0) AS sales FROM c LEFT JOIN s ON s.customer_id = c.customer_id
