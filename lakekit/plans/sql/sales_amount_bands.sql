WITH d AS (SELECT DISTINCT * FROM sale_records WHERE customer_id IS NOT NULL)
SELECT sale_id, updated_at, ingested_at, source_file, amount,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN amount > 1000 THEN 'high' WHEN amount > 100 THEN 'medium'
            WHEN amount > 0 THEN 'low' ELSE 'none' END AS band,
       coalesce(region, 'Desconhecida') AS region_filled, coalesce(state, region, 'N/A') AS state_first
FROM d
