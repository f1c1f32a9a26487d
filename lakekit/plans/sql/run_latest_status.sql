SELECT run_id, parent_run_id, workspace, item_name, item_type, status, started, ended, triggered_by, rows_read, rows_written,
       cu_seconds, throttled, error_message
FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, (ended IS NOT NULL) DESC, status DESC NULLS LAST) = 1
