WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
k AS (SELECT bike_id, msg_id, event_ts, speed, row_number() OVER (PARTITION BY bike_id ORDER BY event_ts DESC, msg_id DESC) AS rk FROM r)
SELECT k.bike_id, m.model, CAST(rk AS INT) AS rank, msg_id, event_ts, speed
FROM k JOIN bike_models m ON m.bike_id = k.bike_id WHERE rk <= 3
