WITH readings AS (
  SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1
)
SELECT m.model, m.home_city, count(*) AS readings, avg(r.speed) AS avg_speed, max(r.event_ts) AS last_event
FROM readings r LEFT JOIN bike_models m ON m.bike_id = r.bike_id
GROUP BY m.model, m.home_city
