-- Every distinct valid change of an order, typed.
WITH r AS (
  SELECT value IS NULL AS tomb, try(decode(value)) AS txt FROM raw_order_changes
), p AS (
  SELECT CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS v FROM r WHERE NOT tomb
), e AS (
  SELECT CASE WHEN json_exists(v, '$.schema') AND json_exists(v, '$.payload')
              THEN json_extract(v, '$.payload') ELSE v END AS env FROM p
), i AS (
  SELECT env, json_extract_string(env, '$.op') AS op,
         json_extract(env, CASE WHEN json_extract_string(env, '$.op') = 'd' THEN '$.before' ELSE '$.after' END) AS img
  FROM e WHERE json_extract_string(env, '$.op') IN ('c', 'r', 'u', 'd')
), c AS (
  SELECT DISTINCT CAST(img->>'$.order_id' AS BIGINT) AS order_id,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.product_id' AS BIGINT) END AS product_id,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.machine_id' AS BIGINT) END AS machine_id,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.order_start_time' AS TIMESTAMPTZ) END AS order_start_time,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.order_end_time' AS TIMESTAMPTZ) END AS order_end_time,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.planned_qty' AS INT) END AS planned_qty,
    CASE WHEN op <> 'd' THEN try_cast(img->>'$.actual_qty' AS INT) END AS actual_qty,
    CASE WHEN op <> 'd' THEN img->>'$.order_status' END AS order_status,
    op AS cdc_op, CAST(env->>'$.source.lsn' AS BIGINT) AS lsn
  FROM i WHERE json_type(img, '$.order_id') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM c
