WITH s AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1),
r AS (SELECT *, (epoch_us(ended) - epoch_us(started)) / 1e6 AS d FROM s WHERE parent_run_id IS NULL AND status IN ('Succeeded', 'Failed', 'Cancelled')),
f AS (SELECT f.workspace, f.item_name, f.run_id,
             (SELECT (epoch_us(x.ended) - epoch_us(f.ended)) / 1e6 FROM r x
              WHERE x.workspace = f.workspace AND x.item_name = f.item_name AND x.status = 'Succeeded' AND x.started > f.started
              ORDER BY x.started LIMIT 1) AS rs
      FROM r f WHERE f.status = 'Failed'),
g AS (SELECT workspace, item_name, count(*) AS runs, count(*) FILTER (WHERE status = 'Succeeded') / count(*) AS success_rate,
             avg(d) AS mean_duration_s, quantile_cont(d, 0.95) AS p95_duration_s FROM r GROUP BY ALL),
h AS (SELECT workspace, item_name, avg(rs) AS resolve_s FROM f GROUP BY ALL)
SELECT g.workspace, g.item_name, runs, success_rate, mean_duration_s, p95_duration_s, resolve_s,
       coalesce(success_rate > 0.99 AND mean_duration_s < 1800 AND p95_duration_s < 2700, false) AS meets_target
FROM g LEFT JOIN h ON h.workspace = g.workspace AND h.item_name = g.item_name
