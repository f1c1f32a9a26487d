SELECT *, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS load_date FROM products
