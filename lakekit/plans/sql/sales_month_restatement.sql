WITH x AS (SELECT *, CAST(date_trunc('month', coalesce(
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(sale_date, '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(sale_date, '%Y-%m-%dT%H:%M:%S')::DATE END
      )) AS DATE) AS month, coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)), 0) AS money FROM sale_records),
months AS (SELECT DISTINCT month AS closed FROM x WHERE month IS NOT NULL),
closing AS (SELECT closed, sale_id, month, money FROM months JOIN x ON ingested_at < closed + INTERVAL 1 month
            QUALIFY row_number() OVER (PARTITION BY closed, sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1),
current AS (SELECT sale_id, month, money FROM x QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1),
old AS (SELECT month, sum(money) AS reported FROM closing WHERE month = closed GROUP BY month),
new AS (SELECT month, sum(money) AS revenue_now,
               sum(CASE WHEN c.sale_id IS NULL THEN money ELSE 0 END) AS late_sales
        FROM current LEFT JOIN (SELECT closed, sale_id FROM closing) c ON c.closed = month AND c.sale_id = current.sale_id
        WHERE month IS NOT NULL GROUP BY month)
SELECT month, coalesce(reported, 0) AS reported, coalesce(late_sales, 0) AS late_sales,
       coalesce(revenue_now, 0) - coalesce(reported, 0) - coalesce(late_sales, 0) AS corrections, coalesce(revenue_now, 0) AS revenue_now
FROM old FULL JOIN new USING (month)
