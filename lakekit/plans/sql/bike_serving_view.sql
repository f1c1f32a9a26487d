WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT bike_id, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start, count(*) AS readings FROM r GROUP BY ALL
