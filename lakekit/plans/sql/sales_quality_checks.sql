WITH k AS (SELECT sale_id, count(*) AS n FROM sale_records GROUP BY 1)
SELECT 'sale_id_unique' AS rule, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations FROM k
UNION ALL SELECT 'customer_id_not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM sale_records
UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM sale_records
UNION ALL SELECT 'sale_date_valid', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(sale_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END) IS NULL) FROM sale_records
UNION ALL SELECT 'state_length', count(*) FILTER (WHERE state IS NULL OR length(trim(state)) <> 2) FROM sale_records
UNION ALL SELECT 'amount_non_negative', count(*) FILTER (WHERE amount < 0) FROM sale_records
UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM sale_records
UNION ALL SELECT 'product_known', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM sale_records
