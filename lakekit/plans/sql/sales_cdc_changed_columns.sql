WITH m AS (SELECT *, CASE WHEN octet_length(update_mask) = 0 THEN 0
                          ELSE CAST(('0x' || right(hex(update_mask), 2)) AS INTEGER) END AS b
           FROM sale_change_log WHERE operation = 4)
SELECT start_lsn, seqval, sale_id,
       list_filter([CASE WHEN b & 1 <> 0 THEN 'sale_id' END, CASE WHEN b & 2 <> 0 THEN 'customer_id' END,
                    CASE WHEN b & 4 <> 0 THEN 'product_id' END, CASE WHEN b & 8 <> 0 THEN 'sale_date' END,
                    CASE WHEN b & 16 <> 0 THEN 'amount' END], lambda x: x IS NOT NULL) AS changed_columns
FROM m
