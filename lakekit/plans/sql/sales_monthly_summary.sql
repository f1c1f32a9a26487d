WITH d AS (SELECT DISTINCT * FROM sale_records),
v AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS dd FROM d)
SELECT region, CAST(year(dd) AS INT) AS year, CAST(month(dd) AS INT) AS month, count(*) AS sales,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM v WHERE dd IS NOT NULL GROUP BY ALL
