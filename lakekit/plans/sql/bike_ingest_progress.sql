SELECT 0 AS batch_id, count(*) AS deliveries, max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 300) AS late
FROM (SELECT floor(epoch(ingest_ts))::BIGINT - floor(epoch(event_ts))::BIGINT AS lag FROM bike_telemetry)
