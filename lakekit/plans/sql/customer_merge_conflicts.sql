SELECT batch_id, customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM customer_batches) GROUP BY ALL HAVING count(*) > 1
