WITH parsed AS (
  SELECT partition_id, "offset", enqueued_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM device_messages
)
SELECT partition_id, "offset", enqueued_at,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS INT) END AS device_id,
       CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN to_timestamp((j ->> '$.ts')::BIGINT)
            WHEN (j ->> '$.ts') LIKE '____-__-__T%' THEN TRY_CAST(j ->> '$.ts' AS TIMESTAMPTZ) END AS reading_ts,
       CASE WHEN json_type(j, '$.payload.temp') <> 'VARCHAR' THEN TRY_CAST(j ->> '$.payload.temp' AS DOUBLE) END AS temperature,
       CASE WHEN json_type(j, '$.payload.hum') <> 'VARCHAR' THEN TRY_CAST(j ->> '$.payload.hum' AS DOUBLE) END AS humidity,
       j ->> '$.payload.loc' AS location,
       j ->> '$.status' AS status
FROM parsed
