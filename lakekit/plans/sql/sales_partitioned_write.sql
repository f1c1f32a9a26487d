SELECT *, strftime(ingested_at, '%Y') AS year, strftime(ingested_at, '%m') AS month, strftime(ingested_at, '%d') AS day FROM sale_records
