WITH s AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1),
h AS (SELECT workspace, to_timestamp(floor(epoch(started) / 3600) * 3600) AS hour_start, count(*) AS jobs,
             count(*) FILTER (WHERE throttled) AS throttles, coalesce(sum(cu_seconds), 0.0) AS cu_seconds
      FROM s GROUP BY ALL)
SELECT workspace, hour_start, jobs, throttles, cu_seconds, cu_seconds / 7200.0 AS usage,
       cu_seconds / 7200.0 > 0.8 AS over_usage, throttles > 10 AS over_throttle, jobs > 100 AS over_jobs
FROM h WHERE cu_seconds / 7200.0 > 0.8 OR throttles > 10 OR jobs > 100
