WITH d AS (SELECT DISTINCT * FROM sale_records)
SELECT region,
       sum(amount) FILTER (WHERE channel = 'store') AS store,
       sum(amount) FILTER (WHERE channel = 'web') AS web,
       sum(amount) FILTER (WHERE channel = 'app') AS app,
       sum(amount) FILTER (WHERE channel = 'marketplace') AS marketplace
FROM d GROUP BY region
