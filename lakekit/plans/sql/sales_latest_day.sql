SELECT * FROM sale_records
WHERE updated_at >= (SELECT max(updated_at) FROM sale_records) - INTERVAL 1 DAY
