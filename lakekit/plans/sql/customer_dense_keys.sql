WITH f AS (SELECT customer_id, min(batch_id) AS first_batch FROM customer_batches GROUP BY 1)
SELECT customer_id, row_number() OVER (ORDER BY first_batch, customer_id) AS customer_key, CAST(first_batch AS INT) AS first_batch FROM f
