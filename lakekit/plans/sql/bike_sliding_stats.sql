WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT msg_id, bike_id, event_ts, count(*) OVER w AS readings_10m, avg(speed) OVER w AS avg_speed_10m
FROM r WINDOW w AS (PARTITION BY bike_id ORDER BY event_ts RANGE BETWEEN INTERVAL 10 minutes PRECEDING AND CURRENT ROW)
