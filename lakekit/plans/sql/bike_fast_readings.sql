WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT msg_id, bike_id, event_ts, speed FROM r WHERE speed > 50.0
