SELECT f.path, f.size_bytes, f.modified_at, l.committed_at AS removed_at
FROM sale_file_listing f
LEFT JOIN (SELECT * FROM sale_file_log QUALIFY row_number() OVER (PARTITION BY path ORDER BY version DESC) = 1) l
  ON l.path = f.path
WHERE (l.path IS NULL AND f.modified_at < TIMESTAMPTZ '2025-03-25 00:00:00+00')
   OR (l.action <> 'add' AND l.committed_at < TIMESTAMPTZ '2025-03-25 00:00:00+00')
