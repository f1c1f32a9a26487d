WITH s AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1),
p AS (SELECT run_id, item_name, (epoch_us(ended) - epoch_us(started)) / 1e6 AS duration_s FROM s
      WHERE parent_run_id IS NULL AND item_type = 'Workflow' AND ended IS NOT NULL),
c AS (SELECT parent_run_id AS run_id, count(*) AS activities,
             sum(CASE WHEN ended IS NOT NULL THEN (epoch_us(ended) - epoch_us(started)) / 1e6 END) AS activity_s,
             sum(rows_written) AS rows_written
      FROM s WHERE parent_run_id IS NOT NULL GROUP BY 1)
SELECT p.run_id, item_name, duration_s, coalesce(activities, 0) AS activities, coalesce(activity_s, 0.0) AS activity_s,
       duration_s - coalesce(activity_s, 0.0) AS overhead_s, CAST(rows_written AS BIGINT) AS rows_written,
       CASE WHEN duration_s <> 0 THEN rows_written / duration_s END AS throughput
FROM p LEFT JOIN c ON c.run_id = p.run_id
