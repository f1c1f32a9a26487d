WITH d AS (SELECT DISTINCT * FROM run_log WHERE error_message IS NOT NULL)
SELECT run_id, recorded_at,
       regexp_matches(error_message, '(^|[^\p{L}\p{N}])timeout([^\p{L}\p{N}]|$)', 'i') AS has_timeout,
       contains(lower(error_message), 'heap') AS contains_heap,
       regexp_matches(error_message, 'stage [0-9]+') AS stage_ref,
       coalesce(regexp_matches(run_id, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(parent_run_id, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(workspace, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(item_name, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(item_type, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(activity_type, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(status, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(triggered_by, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false)
        OR coalesce(regexp_matches(error_message, '(^|[^\p{L}\p{N}])schema([^\p{L}\p{N}]|$)', 'i'), false) AS any_schema
FROM d
