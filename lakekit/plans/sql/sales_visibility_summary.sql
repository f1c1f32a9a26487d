WITH users AS (SELECT user_name FROM row_entitlements UNION SELECT user_name FROM role_members),
e AS (SELECT * FROM row_entitlements WHERE region IS NOT NULL AND channel IS NOT NULL),
adm AS (SELECT DISTINCT user_name FROM role_members WHERE role_name = 'db_owner'),
v AS (SELECT u.user_name, s.amount FROM users u JOIN sale_records s
      ON (u.user_name IN (SELECT user_name FROM adm)
          OR EXISTS (SELECT 1 FROM e WHERE e.user_name = u.user_name AND (e.region = s.region OR e.region = 'ALL')
                     AND (e.channel = s.channel OR e.channel = 'ALL'))))
SELECT u.user_name, count(v.user_name) AS visible_rows, sum(v.amount) AS visible_amount
FROM users u LEFT JOIN v ON v.user_name = u.user_name GROUP BY 1
