WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1)
SELECT msg_id, r.bike_id, event_ts, speed, model, model_year, home_city FROM r LEFT JOIN bike_models m ON m.bike_id = r.bike_id
