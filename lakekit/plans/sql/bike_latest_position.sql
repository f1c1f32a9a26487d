SELECT bike_id, msg_id, event_ts, latitude, longitude, status, battery_pct FROM bike_telemetry
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY event_ts DESC, msg_id DESC) = 1
