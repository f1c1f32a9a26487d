WITH x AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS d, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS a FROM sale_records)
SELECT sale_id, d AS sale_date, customer_id, product_id, quantity, a AS amount, upper(trim(state)) AS state, region, channel,
       'BRL' AS currency, updated_at
FROM x WHERE NOT (sale_date IS NOT NULL AND d IS NULL) AND NOT (amount IS NOT NULL AND a IS NULL)
