-- One typed row per distinct valid change with its earliest arrival.
WITH r AS (
  SELECT "partition", "offset", "timestamp" AS arrival, value IS NULL AS tomb, try(decode(value)) AS txt
  FROM raw_changes
), p AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS v FROM r
), e AS (
  SELECT *, CASE WHEN json_exists(v, '$.schema') AND json_exists(v, '$.payload')
                 THEN json_extract(v, '$.payload') ELSE v END AS env FROM p
), o AS (
  SELECT *, CASE WHEN json_type(env, '$.op') = 'VARCHAR' THEN json_extract_string(env, '$.op') END AS op FROM e
), i AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS img FROM o
), d AS (
  SELECT "partition", "offset", arrival,
    CASE WHEN tomb THEN 'tombstone' WHEN v IS NULL THEN 'malformed'
         WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
         WHEN coalesce(json_type(img, '$.event_id') NOT IN ('BIGINT', 'UBIGINT'), true)
              OR try_cast(json_extract_string(img, '$.event_id') AS BIGINT) IS NULL THEN 'missing_key'
         ELSE 'keep' END AS verdict,
    try_cast(json_extract_string(img, '$.event_id') AS BIGINT) AS event_id,
    CASE WHEN op <> 'd' AND json_type(img, '$.machine_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(img, '$.machine_id') AS BIGINT) END AS machine_id,
    CASE WHEN op <> 'd' AND json_type(img, '$.event_type') = 'VARCHAR' THEN json_extract_string(img, '$.event_type') END AS event_type,
    CASE WHEN op <> 'd' AND json_type(img, '$.event_time') = 'VARCHAR' THEN json_extract_string(img, '$.event_time') END AS event_time_text,
    CASE WHEN op <> 'd' AND json_type(img, '$.error_code') = 'VARCHAR' THEN json_extract_string(img, '$.error_code') END AS error_code,
    CASE WHEN op <> 'd' AND json_type(img, '$.payload') = 'VARCHAR' THEN json_extract_string(img, '$.payload') END AS payload,
    op AS cdc_op,
    CASE WHEN json_type(env, '$.source.lsn') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(env, '$.source.lsn') AS BIGINT) END AS lsn,
    CASE WHEN json_type(env, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(env, '$.source.ts_ms') AS BIGINT) END AS ts_ms
  FROM i
), k AS (
  SELECT *, try_cast(event_time_text AS TIMESTAMPTZ) AS event_time FROM d WHERE verdict = 'keep'
), c AS (
  SELECT event_id, lsn, cdc_op, any_value(machine_id) AS machine_id, any_value(event_type) AS event_type,
         any_value(event_time) AS event_time, any_value(error_code) AS error_code, any_value(payload) AS payload,
         any_value(ts_ms) AS ts_ms, min(arrival) AS arrival, count(*) AS n_copies
  FROM k GROUP BY event_id, lsn, cdc_op
)
SELECT event_id, machine_id, event_type, event_time, error_code, payload, cdc_op, lsn,
       CAST(event_time AS DATE) AS event_date, arrival FROM c
