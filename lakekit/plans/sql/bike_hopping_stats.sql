WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
b AS (SELECT *, to_timestamp(floor(epoch(event_ts) / 300) * 300) AS s0 FROM r),
w AS (SELECT *, s0 AS ws FROM b UNION ALL SELECT *, s0 - INTERVAL 5 minutes AS ws FROM b)
SELECT bike_id, ws AS window_start, ws + INTERVAL 10 minutes AS window_end, count(*) AS readings, avg(speed) AS avg_speed
FROM w WHERE ingest_ts <= ws + INTERVAL 20 minutes GROUP BY ALL
