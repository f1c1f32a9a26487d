WITH c AS (SELECT * FROM sale_change_log WHERE operation <> 3),
f AS (SELECT sale_id, operation AS first_op FROM c QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY start_lsn, seqval, operation) = 1),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1),
j AS (SELECT l.*, f.first_op <> 2 AS existed, l.operation <> 1 AS exists_after FROM l JOIN f ON f.sale_id = l.sale_id)
SELECT sale_id, CASE WHEN NOT existed AND exists_after THEN 'insert' WHEN existed AND NOT exists_after THEN 'delete' ELSE 'update' END AS net_change,
       CASE WHEN exists_after THEN customer_id END AS customer_id, CASE WHEN exists_after THEN product_id END AS product_id,
       CASE WHEN exists_after THEN sale_date END AS sale_date, CASE WHEN exists_after THEN amount END AS amount, start_lsn AS last_lsn
FROM j WHERE existed OR exists_after
