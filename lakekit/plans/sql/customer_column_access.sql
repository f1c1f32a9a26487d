WITH last AS (SELECT principal, object_name, column_name, action, arg_max(permission, stmt_seq) AS permission FROM access_grants GROUP BY ALL),
e AS (SELECT * FROM last WHERE permission <> 'REVOKE' AND object_name IN ('crm.customers', 'SCHEMA::crm') AND action IN ('SELECT', 'UNMASK')),
cols AS (SELECT unnest(['customer_id', 'name', 'email', 'phone', 'card_number', 'tax_id', 'city', 'state', 'segment']) AS column_name),
ec AS (SELECT e.principal, c.column_name, e.action, e.permission FROM e JOIN cols c
       ON (e.object_name = 'SCHEMA::crm' OR e.column_name IS NULL OR e.column_name = c.column_name)),
users AS (SELECT user_name FROM role_members UNION SELECT principal FROM access_grants WHERE NOT starts_with(principal, 'role_')),
up AS (SELECT user_name, user_name AS principal FROM users UNION SELECT user_name, role_name FROM role_members),
r AS (SELECT up.user_name, ec.column_name, ec.action, bool_or(permission = 'GRANT') AND NOT bool_or(permission = 'DENY') AS ok
      FROM ec JOIN up ON up.principal = ec.principal GROUP BY ALL)
SELECT u.user_name, c.column_name, coalesce(s.ok, false) AS can_select, coalesce(m.ok, false) AS can_unmask
FROM users u CROSS JOIN cols c
LEFT JOIN r s ON s.user_name = u.user_name AND s.column_name = c.column_name AND s.action = 'SELECT'
LEFT JOIN r m ON m.user_name = u.user_name AND m.column_name = c.column_name AND m.action = 'UNMASK'
