WITH d AS (SELECT DISTINCT * FROM sale_records WHERE NOT coalesce(amount > 100000, false))
SELECT sale_id, sale_date, customer_id, product_id,
       CASE WHEN quantity < 0 THEN -quantity ELSE quantity END AS quantity,
       CASE WHEN quantity < 0 THEN -amount ELSE amount END AS amount,
       state, region, channel, updated_at, ingested_at, source_file
FROM d
