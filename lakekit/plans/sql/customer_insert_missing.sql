WITH t AS (SELECT * FROM customer_batches WHERE batch_id IN (1) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
s AS (SELECT * FROM customer_batches WHERE batch_id IN (2, 3, 4, 5, 6)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at ASC, batch_id ASC, name ASC NULLS FIRST, email ASC NULLS FIRST, phone ASC NULLS FIRST, card_number ASC NULLS FIRST, tax_id ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, segment ASC NULLS FIRST) = 1)
SELECT customer_id, name, email, phone, card_number, tax_id, city, state, segment, updated_at, batch_id FROM t
UNION ALL SELECT customer_id, name, email, phone, card_number, tax_id, city, state, segment, updated_at, batch_id FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t)
