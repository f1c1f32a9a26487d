WITH x AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(sale_date, '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(sale_date, '%Y-%m-%dT%H:%M:%S')::DATE END
      ) AS sale_day, coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)), 0) AS money FROM sale_records
           QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated_at DESC, ingested_at DESC, source_file DESC, sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, channel DESC NULLS LAST) = 1),
c AS (SELECT customer_id, max(sale_day) FILTER (quantity > 0) AS last_purchase, count(*) FILTER (quantity > 0) AS purchases, sum(money) AS revenue
      FROM x WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) FILTER (quantity > 0) > 0),
s AS (SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency,
             CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency,
             CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary FROM c)
SELECT *, concat(recency, frequency, monetary) AS segment FROM s
