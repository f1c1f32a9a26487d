WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
axis AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-03-31 23:00:00+00', INTERVAL 1 hour)) AS h),
hb AS (SELECT bike_id, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS h, avg(speed) AS a FROM r GROUP BY ALL),
bikes AS (SELECT DISTINCT bike_id FROM r)
SELECT b.bike_id, list(axis.h ORDER BY axis.h) AS hours, list(coalesce(hb.a, 0.0) ORDER BY axis.h) AS avg_speed
FROM bikes b CROSS JOIN axis LEFT JOIN hb ON hb.bike_id = b.bike_id AND hb.h = axis.h
GROUP BY b.bike_id
