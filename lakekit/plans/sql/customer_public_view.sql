SELECT customer_id, name, city, state, segment FROM customer_batches WHERE batch_id = 6
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, city DESC NULLS LAST) = 1
