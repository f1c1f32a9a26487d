WITH c AS (
  SELECT 'region' AS candidate, region AS value, count(*) AS n FROM sale_records GROUP BY 2
  UNION ALL SELECT 'channel', channel, count(*) FROM sale_records GROUP BY 2
  UNION ALL SELECT 'state', state, count(*) FROM sale_records GROUP BY 2
  UNION ALL SELECT 'ingest_day', CAST(CAST(ingested_at AS DATE) AS VARCHAR), count(*) FROM sale_records GROUP BY 2)
SELECT candidate, count(*) AS partitions, min(n) AS min_rows, max(n) AS max_rows,
       CASE WHEN count(*) < 100 THEN 'too_few' WHEN count(*) > 10000 THEN 'too_many' ELSE 'ok' END AS verdict
FROM c GROUP BY 1
