WITH b AS (SELECT * FROM customer_batches WHERE batch_id IN (1) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1),
a AS (SELECT * FROM customer_batches WHERE batch_id IN (6) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, tax_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) = 1)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN 'both' WHEN a.customer_id IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS side,
       CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN (a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone OR a.card_number IS DISTINCT FROM b.card_number OR a.tax_id IS DISTINCT FROM b.tax_id OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.segment IS DISTINCT FROM b.segment) END AS changed
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
