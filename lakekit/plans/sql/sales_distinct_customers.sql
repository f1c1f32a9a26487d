SELECT channel, strftime(updated_at, '%Y-%m') AS month, count(*) AS sales, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, sum(amount) AS total_amount
FROM sale_records GROUP BY ALL
