WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
w AS (SELECT *, to_timestamp(floor(epoch(event_ts) / 300) * 300) AS ws FROM r)
SELECT bike_id, ws AS window_start, ws + INTERVAL 5 minutes AS window_end, count(*) AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM w WHERE ingest_ts <= ws + INTERVAL 15 minutes GROUP BY ALL
