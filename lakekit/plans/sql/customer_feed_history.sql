WITH d AS (SELECT DISTINCT * FROM customer_change_feed)
SELECT _commit_version, max(_commit_timestamp) AS commit_ts, count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates, count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) AS changes, count(DISTINCT customer_id) AS customers
FROM d GROUP BY 1
