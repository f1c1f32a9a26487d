SELECT start_lsn, max(tran_end_time) AS commit_time, count(*) FILTER (WHERE operation = 2) AS inserts,
       count(*) FILTER (WHERE operation = 4) AS updates, count(*) FILTER (WHERE operation = 1) AS deletes, count(DISTINCT sale_id) AS sales
FROM sale_change_log GROUP BY 1
