SELECT *, count(*) AS copies FROM sale_records GROUP BY ALL HAVING count(*) > 1
