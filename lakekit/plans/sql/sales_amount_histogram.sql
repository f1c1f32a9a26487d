WITH v AS (SELECT amount FROM sale_records WHERE amount IS NOT NULL),
s AS (SELECT min(amount) AS lo, max(amount) AS hi FROM v),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((amount - lo) / (hi - lo) * 20), 19) END AS INT) AS bucket FROM v, s),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY 1),
g AS (SELECT CAST(unnest(range(20)) AS INT) AS bucket)
SELECT g.bucket, lo + g.bucket * (hi - lo) / 20 AS lower, lo + (g.bucket + 1) * (hi - lo) / 20 AS upper,
       coalesce(n, 0) AS rows
FROM g CROSS JOIN s LEFT JOIN c ON c.bucket = g.bucket
