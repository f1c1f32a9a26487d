WITH b AS (SELECT * FROM customer_batches WHERE batch_id IN (1) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
a AS (SELECT * FROM customer_batches WHERE batch_id IN (6) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1)
SELECT b.customer_id, b.name, b.email, b.phone, b.card_number, b.tax_id, b.city, b.state, b.segment, b.extracted_at AS last_updated FROM b LEFT JOIN a ON a.customer_id = b.customer_id
  WHERE a.customer_id IS NULL OR (coalesce(a.segment = 'governo', false) = false AND NOT (a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment))
UNION ALL SELECT a.customer_id, a.name, a.email, a.phone, a.card_number, a.tax_id, a.city, a.state, a.segment, a.extracted_at FROM b JOIN a ON a.customer_id = b.customer_id
  WHERE coalesce(a.segment = 'governo', false) = false AND (a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment)
UNION ALL SELECT a.customer_id, a.name, a.email, a.phone, a.card_number, a.tax_id, a.city, a.state, a.segment, a.extracted_at FROM a WHERE a.customer_id NOT IN (SELECT customer_id FROM b) AND a.email IS NOT NULL
