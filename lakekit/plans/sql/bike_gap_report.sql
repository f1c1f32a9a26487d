WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
p AS (SELECT msg_id, bike_id, event_ts, lag(event_ts) OVER (PARTITION BY bike_id ORDER BY event_ts, msg_id) AS prev_event_ts FROM r)
SELECT msg_id, bike_id, event_ts, prev_event_ts,
       (epoch_us(event_ts) - epoch_us(prev_event_ts)) / 60e6 AS gap_minutes,
       1 + sum(CASE WHEN (epoch_us(event_ts) - epoch_us(prev_event_ts)) / 60e6 > 30 THEN 1 ELSE 0 END)
             OVER (PARTITION BY bike_id ORDER BY event_ts, msg_id ROWS UNBOUNDED PRECEDING) AS session_no
FROM p
