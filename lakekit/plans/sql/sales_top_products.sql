WITH d AS (SELECT DISTINCT * FROM sale_records),
p AS (SELECT product_id, coalesce(sum(amount), 0.0) AS revenue, CAST(sum(quantity) AS BIGINT) AS units FROM d GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rk FROM p)
SELECT CAST(rk AS INT) AS rank, k.product_id, pr.name, revenue, units
FROM k LEFT JOIN products pr ON pr.product_id = k.product_id WHERE rk <= 10
