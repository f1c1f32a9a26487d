WITH r AS (SELECT * FROM bike_telemetry QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts) = 1),
g AS (SELECT *, CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY bike_id ORDER BY event_ts)) > 30 * 60e6 THEN 1 ELSE 0 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY bike_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT bike_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS readings,
       avg(speed) AS avg_speed, count(*) FILTER (WHERE speed > 0) AS moving
FROM s GROUP BY bike_id, sid
