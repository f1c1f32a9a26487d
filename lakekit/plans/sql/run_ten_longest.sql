WITH s AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1),
d AS (SELECT *, (epoch_us(ended) - epoch_us(started)) / 1e6 AS duration_s FROM s WHERE parent_run_id IS NULL AND ended IS NOT NULL),
k AS (SELECT *, row_number() OVER (ORDER BY duration_s DESC, run_id) AS rk FROM d)
SELECT CAST(rk AS INT) AS rank, run_id, workspace, item_name, status, started, duration_s FROM k WHERE rk <= 10
