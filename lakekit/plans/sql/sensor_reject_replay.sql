-- Kinds and texts of the mapped values, one message per key.
WITH m AS (SELECT * FROM device_messages QUALIFY row_number() OVER (PARTITION BY partition_id, "offset" ORDER BY enqueued_at) = 1),
v AS (SELECT *, CASE WHEN body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb FROM m),
t AS (SELECT *,
        json_type(jb, '$.id') AS k_id, json_extract_string(jb, '$.id') AS s_id,
        json_type(jb, '$.ts') AS k_ts, json_extract_string(jb, '$.ts') AS s_ts,
        json_type(jb, '$.payload.temp') AS k_temp, json_extract_string(jb, '$.payload.temp') AS s_temp,
        json_type(jb, '$.payload.hum') AS k_hum, json_extract_string(jb, '$.payload.hum') AS s_hum,
        json_type(jb, '$.payload.loc') AS k_loc, json_extract_string(jb, '$.payload.loc') AS s_loc,
        json_type(jb, '$.status') AS k_status, json_extract_string(jb, '$.status') AS s_status
      FROM v WHERE jb IS NOT NULL),
c AS (SELECT *,
        CASE WHEN k_id NOT IN ('VARCHAR', 'NULL') AND TRY_CAST(s_id AS DOUBLE) = floor(TRY_CAST(s_id AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s_id AS DOUBLE) AS INTEGER) END AS device_id,
        CASE WHEN k_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') THEN TRY_CAST(s_ts AS TIMESTAMPTZ)
             WHEN k_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN to_timestamp(CAST(s_ts AS DOUBLE)) END AS plain_ts,
        CASE WHEN k_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN TRY_STRPTIME(s_ts, '%d/%m/%Y %H:%M') AT TIME ZONE 'UTC' END AS day_first_ts,
        CASE WHEN k_temp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_temp AS DOUBLE) END AS temperature,
        CASE WHEN k_hum IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_hum AS DOUBLE) END AS humidity,
        CASE WHEN k_loc NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN s_loc END AS location,
        CASE WHEN k_status NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN s_status END AS status
      FROM t),
-- A value is in order when it is absent, null or converted; 'n/a' and day-first times only since the mend.
f AS (SELECT *, coalesce(k_id, 'NULL') = 'NULL' OR device_id IS NOT NULL AS ok_id,
        coalesce(k_ts, 'NULL') = 'NULL' OR plain_ts IS NOT NULL AS ok_ts,
        coalesce(k_temp, 'NULL') = 'NULL' OR temperature IS NOT NULL AS ok_temp,
        coalesce(k_hum, 'NULL') = 'NULL' OR humidity IS NOT NULL AS ok_hum,
        (coalesce(k_loc, 'NULL') = 'NULL' OR location IS NOT NULL) AND (coalesce(k_status, 'NULL') = 'NULL' OR status IS NOT NULL) AS ok_text
      FROM c)
SELECT partition_id, "offset", device_id, coalesce(plain_ts, day_first_ts) AS reading_ts, temperature, humidity, location, status,
       NOT (ok_ts AND ok_temp AND ok_hum) AS replayed
FROM f
WHERE ok_id AND ok_text AND (ok_ts OR day_first_ts IS NOT NULL) AND (ok_temp OR s_temp = 'n/a') AND (ok_hum OR s_hum = 'n/a')
