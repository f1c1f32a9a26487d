SELECT batch_id, customer_id, updated_at,
       sha256(CASE WHEN name IS NULL THEN '-1:' ELSE CAST(length(name) AS VARCHAR) || ':' || name END || CASE WHEN email IS NULL THEN '-1:' ELSE CAST(length(email) AS VARCHAR) || ':' || email END || CASE WHEN phone IS NULL THEN '-1:' ELSE CAST(length(phone) AS VARCHAR) || ':' || phone END || CASE WHEN card_number IS NULL THEN '-1:' ELSE CAST(length(card_number) AS VARCHAR) || ':' || card_number END || CASE WHEN tax_id IS NULL THEN '-1:' ELSE CAST(length(tax_id) AS VARCHAR) || ':' || tax_id END || CASE WHEN city IS NULL THEN '-1:' ELSE CAST(length(city) AS VARCHAR) || ':' || city END || CASE WHEN state IS NULL THEN '-1:' ELSE CAST(length(state) AS VARCHAR) || ':' || state END || CASE WHEN segment IS NULL THEN '-1:' ELSE CAST(length(segment) AS VARCHAR) || ':' || segment END) AS row_hash,
       sha256(CAST(customer_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS version_key
FROM (SELECT DISTINCT * FROM customer_batches)
