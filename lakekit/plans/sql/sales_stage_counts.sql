WITH d AS (SELECT DISTINCT * FROM sale_records),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1),
v AS (SELECT * FROM l WHERE (CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
p AS (SELECT * FROM v WHERE product_id IN (SELECT product_id FROM products)),
c AS (SELECT * FROM p WHERE customer_id IN (SELECT customer_id FROM customer_batches)),
s AS (SELECT 1 AS step, 'raw' AS stage, (SELECT count(*) FROM sale_records) AS rows
      UNION ALL SELECT 2, 'distinct', (SELECT count(*) FROM d)
      UNION ALL SELECT 3, 'latest', (SELECT count(*) FROM l)
      UNION ALL SELECT 4, 'valid_date', (SELECT count(*) FROM v)
      UNION ALL SELECT 5, 'known_product', (SELECT count(*) FROM p)
      UNION ALL SELECT 6, 'known_customer', (SELECT count(*) FROM c))
SELECT CAST(step AS INT) AS step, stage, rows, coalesce(lag(rows) OVER (ORDER BY step) - rows, 0) AS dropped FROM s
