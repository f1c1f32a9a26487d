WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
c AS (SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start, bike_id, count(*) AS readings FROM r GROUP BY ALL),
k AS (SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY readings DESC, bike_id) AS rk, bike_id, readings FROM c)
SELECT hour_start, CAST(rk AS INT) AS rank, bike_id, readings FROM k WHERE rk <= 3
