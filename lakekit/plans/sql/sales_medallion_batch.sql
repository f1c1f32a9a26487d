WITH m AS (SELECT avg(amount) AS m FROM sale_records), d AS (SELECT DISTINCT * FROM sale_records)
SELECT customer_id, state, count(*) AS total_sales, avg(coalesce(amount, m)) AS avg_amount FROM d, m GROUP BY customer_id, state
