WITH m AS (SELECT * FROM device_messages QUALIFY row_number() OVER (PARTITION BY partition_id, "offset" ORDER BY enqueued_at) = 1),
v AS (SELECT *, CASE WHEN body IS NOT NULL AND body <> '' AND json_valid(body) THEN body END AS jb FROM m),
o AS (SELECT *, coalesce(CASE WHEN jb IS NOT NULL THEN json_type(jb) END = 'OBJECT', false) AS is_obj FROM v),
t AS (SELECT *,
        json_type(jb, '$.id') AS k_id, json_extract_string(jb, '$.id') AS s_id,
        json_type(jb, '$.ts') AS k_ts, json_extract_string(jb, '$.ts') AS s_ts,
        json_type(jb, '$.payload.temp') AS k_temp, json_extract_string(jb, '$.payload.temp') AS s_temp,
        json_type(jb, '$.payload.hum') AS k_hum, json_extract_string(jb, '$.payload.hum') AS s_hum,
        json_type(jb, '$.payload.loc') AS k_loc, json_extract_string(jb, '$.payload.loc') AS s_loc,
        json_type(jb, '$.status') AS k_status, json_extract_string(jb, '$.status') AS s_status
      FROM o),
c AS (SELECT *,
        CASE WHEN k_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_id AS INTEGER)
             WHEN k_id = 'DOUBLE' AND TRY_CAST(s_id AS DOUBLE) = floor(TRY_CAST(s_id AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_id AS DOUBLE) AS INTEGER) END AS device_id,
        CASE WHEN k_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') THEN TRY_CAST(s_ts AS TIMESTAMPTZ)
             WHEN k_ts IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(s_ts AS BIGINT))
             WHEN k_ts = 'DOUBLE' THEN to_timestamp(CAST(s_ts AS DOUBLE)) END AS reading_ts,
        CASE WHEN k_temp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_temp AS DOUBLE) END AS temperature,
        CASE WHEN k_hum IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_hum AS DOUBLE) END AS humidity,
        CASE WHEN k_loc NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN s_loc END AS location,
        CASE WHEN k_status NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN s_status END AS status
      FROM t),
p AS (SELECT *, NOT is_obj
          OR (k_id IS NOT NULL AND k_id <> 'NULL' AND device_id IS NULL)
          OR (k_ts IS NOT NULL AND k_ts <> 'NULL' AND reading_ts IS NULL)
          OR (k_temp IS NOT NULL AND k_temp <> 'NULL' AND temperature IS NULL)
          OR (k_hum IS NOT NULL AND k_hum <> 'NULL' AND humidity IS NULL)
          OR (k_loc IS NOT NULL AND k_loc <> 'NULL' AND location IS NULL)
          OR (k_status IS NOT NULL AND k_status <> 'NULL' AND status IS NULL) AS rejected
      FROM c),
r AS (SELECT partition_id, "offset", enqueued_at, landing_file, device_id, reading_ts, temperature, humidity, location, status FROM p WHERE NOT rejected)
SELECT to_timestamp(floor(epoch(reading_ts) / 300) * 300) AS window_start, count(*) AS errors, count(DISTINCT device_id) AS devices
FROM r WHERE reading_ts IS NOT NULL AND status = 'ERROR' GROUP BY 1 HAVING count(*) > 1
