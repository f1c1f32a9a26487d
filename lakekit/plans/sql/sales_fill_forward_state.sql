WITH d AS (SELECT DISTINCT * FROM sale_records WHERE customer_id IS NOT NULL)
SELECT sale_id, customer_id, updated_at, ingested_at, source_file, state,
       coalesce(state, last_value(state IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, ingested_at ASC NULLS FIRST, sale_id ASC NULLS FIRST, source_file ASC NULLS FIRST, sale_date ASC NULLS FIRST, product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, amount ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, channel ASC NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS state_filled,
       coalesce(state, first_value(state IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, ingested_at ASC NULLS FIRST, sale_id ASC NULLS FIRST, source_file ASC NULLS FIRST, sale_date ASC NULLS FIRST, product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, amount ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, channel ASC NULLS FIRST
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS state_back
FROM d
