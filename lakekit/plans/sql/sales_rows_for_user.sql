WITH e AS (SELECT * FROM row_entitlements WHERE user_name = 'analista01@corp.example' AND region IS NOT NULL AND channel IS NOT NULL),
adm AS (SELECT count(*) > 0 AS a FROM role_members WHERE user_name = 'analista01@corp.example' AND role_name = 'db_owner')
SELECT s.* FROM sale_records s, adm
WHERE adm.a OR EXISTS (SELECT 1 FROM e WHERE (e.region = s.region OR e.region = 'ALL') AND (e.channel = s.channel OR e.channel = 'ALL'))
