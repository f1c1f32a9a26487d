WITH m AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
r AS (SELECT bike_id, event_ts, lower(trim(status, E' \t\n\r')) AS status FROM m WHERE status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY bike_id, event_ts ORDER BY msg_id DESC) = 1),
grid AS (SELECT hour_start, bike_id FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-03-31 23:00:00+00', INTERVAL 1 hour)) AS hour_start)
         CROSS JOIN (SELECT DISTINCT bike_id FROM r)),
known AS (SELECT grid.hour_start, grid.bike_id, r.status FROM grid ASOF JOIN r ON grid.bike_id = r.bike_id AND grid.hour_start >= r.event_ts)
SELECT hour_start, home_city, status, count(*) AS bikes FROM known LEFT JOIN bike_models USING (bike_id) GROUP BY ALL
