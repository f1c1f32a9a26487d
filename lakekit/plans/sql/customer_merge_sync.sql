WITH b AS (SELECT * FROM customer_batches WHERE batch_id IN (1, 2, 3, 4, 5) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, batch_id DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
a AS (SELECT * FROM customer_batches WHERE batch_id IN (6) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, batch_id DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1)
SELECT a.customer_id, a.name, a.email, a.phone, a.card_number, a.tax_id, a.city, a.state, a.segment,
       CASE WHEN b.customer_id IS NULL THEN 'insert' WHEN a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment THEN 'update' ELSE 'none' END AS change
FROM a LEFT JOIN b ON a.customer_id = b.customer_id
