WITH r1 AS (SELECT * FROM customer_batches WHERE batch_id IN (1) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
r6 AS (SELECT * FROM customer_batches WHERE batch_id IN (6) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
ts AS (SELECT max(extracted_at) AS t FROM customer_batches WHERE batch_id = 6),
c AS (
  SELECT customer_id, name, email, phone, card_number, tax_id, city, state, segment, 'insert' AS _change_type FROM r6 WHERE customer_id NOT IN (SELECT customer_id FROM r1)
  UNION ALL SELECT customer_id, name, email, phone, card_number, tax_id, city, state, segment, 'delete' FROM r1 WHERE customer_id NOT IN (SELECT customer_id FROM r6)
  UNION ALL SELECT b.customer_id, b.name, b.email, b.phone, b.card_number, b.tax_id, b.city, b.state, b.segment, 'update_preimage' FROM r1 b JOIN r6 a ON a.customer_id = b.customer_id WHERE a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment
  UNION ALL SELECT a.customer_id, a.name, a.email, a.phone, a.card_number, a.tax_id, a.city, a.state, a.segment, 'update_postimage' FROM r1 b JOIN r6 a ON a.customer_id = b.customer_id WHERE a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment)
SELECT c.*, CAST(1 AS BIGINT) AS _commit_version, ts.t AS _commit_timestamp FROM c, ts
