WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT bike_id, to_timestamp(floor(epoch(event_ts) / 600) * 600) AS bin_start, count(*) AS stalled_readings
FROM r WHERE lower(trim(status)) = 'active' AND speed = 0
GROUP BY ALL HAVING count(*) > 1
