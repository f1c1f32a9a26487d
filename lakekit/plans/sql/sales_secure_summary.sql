WITH d AS (SELECT DISTINCT * FROM sale_records)
SELECT region, channel, count(*) AS sales, count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount
FROM d GROUP BY ALL
