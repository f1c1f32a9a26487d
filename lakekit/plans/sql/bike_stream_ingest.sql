WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT msg_id, event_ts, bike_id, speed, latitude, longitude, CASE WHEN status IS NULL THEN NULL ELSE lower(trim(status)) END AS status, battery_pct, ingest_ts FROM r
