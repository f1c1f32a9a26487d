WITH s AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1)
SELECT run_id, parent_run_id, item_name, item_type, started, ended,
       CASE WHEN error_message IS NULL THEN NULL ELSE split_part(error_message, chr(10), 1) END AS error_first_line
FROM s WHERE status = 'Failed' AND started > TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 7 days
