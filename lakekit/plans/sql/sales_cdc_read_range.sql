SELECT *, row_number() OVER (ORDER BY start_lsn, seqval, operation) AS commit_order FROM sale_change_log
WHERE tran_end_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND tran_end_time < TIMESTAMPTZ '2025-02-08 00:00:00+00'
