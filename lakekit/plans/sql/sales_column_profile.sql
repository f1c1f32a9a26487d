SELECT 'sale_id' AS column_name, count(*) AS rows, count(*) - count(sale_id) AS nulls, count(DISTINCT sale_id) AS distinct_values, CAST(min(sale_id) AS VARCHAR) AS min_value, CAST(max(sale_id) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'sale_date' AS column_name, count(*) AS rows, count(*) - count(sale_date) AS nulls, count(DISTINCT sale_date) AS distinct_values, CAST(min(sale_date) AS VARCHAR) AS min_value, CAST(max(sale_date) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values, CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values, CAST(min(product_id) AS VARCHAR) AS min_value, CAST(max(product_id) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, count(DISTINCT quantity) AS distinct_values, CAST(min(quantity) AS VARCHAR) AS min_value, CAST(max(quantity) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'amount' AS column_name, count(*) AS rows, count(*) - count(amount) AS nulls, count(DISTINCT amount) AS distinct_values, CAST(min(amount) AS VARCHAR) AS min_value, CAST(max(amount) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'state' AS column_name, count(*) AS rows, count(*) - count(state) AS nulls, count(DISTINCT state) AS distinct_values, CAST(min(state) AS VARCHAR) AS min_value, CAST(max(state) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'region' AS column_name, count(*) AS rows, count(*) - count(region) AS nulls, count(DISTINCT region) AS distinct_values, CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'channel' AS column_name, count(*) AS rows, count(*) - count(channel) AS nulls, count(DISTINCT channel) AS distinct_values, CAST(min(channel) AS VARCHAR) AS min_value, CAST(max(channel) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'updated_at' AS column_name, count(*) AS rows, count(*) - count(updated_at) AS nulls, count(DISTINCT updated_at) AS distinct_values, strftime(min(updated_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(updated_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM sale_records
UNION ALL SELECT 'ingested_at' AS column_name, count(*) AS rows, count(*) - count(ingested_at) AS nulls, count(DISTINCT ingested_at) AS distinct_values, strftime(min(ingested_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(ingested_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM sale_records
UNION ALL SELECT 'source_file' AS column_name, count(*) AS rows, count(*) - count(source_file) AS nulls, count(DISTINCT source_file) AS distinct_values, CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value FROM sale_records
UNION ALL SELECT 'customer_id,product_id', count(*), count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL), count(DISTINCT (customer_id, product_id)) FILTER (WHERE customer_id IS NOT NULL AND product_id IS NOT NULL), NULL, NULL FROM sale_records
