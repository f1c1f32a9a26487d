WITH d AS (SELECT DISTINCT * FROM customer_change_feed WHERE _change_type <> 'update_preimage'),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _commit_version DESC,
        CASE _change_type WHEN 'delete' THEN 0 WHEN 'insert' THEN 1 ELSE 2 END DESC, name DESC NULLS LAST, status DESC NULLS LAST, tier DESC NULLS LAST, email DESC NULLS LAST) = 1)
SELECT customer_id, name, status, tier, email, _commit_version AS version FROM l WHERE _change_type <> 'delete'
