SELECT channel, count(*) AS sales, sum(amount) AS total_amount FROM sale_records GROUP BY channel
