WITH c AS (SELECT bike_id, count(*) AS rows FROM bike_telemetry GROUP BY 1),
m AS (SELECT median(rows) AS md FROM c)
SELECT bike_id, rows, rows / md AS ratio FROM c, m WHERE rows >= 5 * md
