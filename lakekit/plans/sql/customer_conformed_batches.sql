SELECT customer_id, name AS customer_name, email, city, state, coalesce(segment, 'desconhecido') AS segment,
       'BR' AS country, batch_id AS load_batch, updated_at
FROM customer_batches
