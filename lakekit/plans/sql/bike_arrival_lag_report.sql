WITH f AS (SELECT msg_id, min(ingest_ts) AS first_ts FROM bike_telemetry GROUP BY 1),
fh AS (SELECT to_timestamp(floor(epoch(first_ts) / 3600) * 3600) AS hour_start, count(*) AS first_deliveries FROM f GROUP BY 1),
h AS (SELECT to_timestamp(floor(epoch(ingest_ts) / 3600) * 3600) AS hour_start, count(*) AS deliveries,
             max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_lag_s,
             count(*) FILTER (WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 > 600) AS late,
             count(*) FILTER (WHERE epoch_us(ingest_ts) < epoch_us(event_ts)) AS early
      FROM bike_telemetry GROUP BY 1)
SELECT h.hour_start, deliveries, coalesce(first_deliveries, 0) AS first_deliveries,
       deliveries - coalesce(first_deliveries, 0) AS redeliveries, max_lag_s, late, early
FROM h LEFT JOIN fh ON fh.hour_start = h.hour_start
