WITH live AS (WITH snap AS (SELECT sale_id, customer_id, product_id,
                     CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS sale_date,
                     TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount
              FROM sale_records QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1),
last AS (SELECT * FROM sale_change_log WHERE operation <> 3
         QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1)
SELECT sale_id, customer_id, product_id, sale_date, amount FROM snap WHERE sale_id NOT IN (SELECT sale_id FROM last)
UNION ALL SELECT sale_id, customer_id, product_id, sale_date, amount FROM last WHERE operation <> 1)
SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, max(amount) AS max_amount
FROM live LEFT JOIN products USING (product_id) GROUP BY 1, 2
