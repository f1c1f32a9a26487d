WITH versions AS (
  SELECT version, max(committed_at) AS committed_at, max(operation) AS operation,
         count(*) FILTER (action = 'add') AS files_added, count(*) FILTER (action = 'remove') AS files_removed
  FROM sale_file_log GROUP BY version
), standing AS (
  SELECT v.version, l.path, arg_max(l.action, l.version) AS action, arg_max(l.size_bytes, l.version) AS size_bytes
  FROM versions v JOIN sale_file_log l ON l.version <= v.version
  GROUP BY v.version, l.path
)
SELECT v.*, count(*) FILTER (s.action = 'add') AS live_files,
       coalesce(sum(s.size_bytes) FILTER (s.action = 'add'), 0)::BIGINT AS live_bytes
FROM versions v JOIN standing s USING (version)
GROUP BY ALL
