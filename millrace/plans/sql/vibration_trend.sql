-- Least-squares line of heartbeat vibration over days since 2026-03-01, machines with 10+ readings.
WITH r AS (
  SELECT machine_id, CAST(json_extract(payload, '$.vibration') AS DOUBLE) AS v,
         (epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 86400e6 AS t
  FROM (SELECT DISTINCT ON (event_id) * FROM machine_events)
  WHERE upper(trim(event_type)) = 'HEARTBEAT' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.vibration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
)
SELECT machine_id, count(*) AS n_readings, regr_slope(v, t) AS slope_per_day, regr_intercept(v, t) AS intercept
FROM r GROUP BY machine_id HAVING count(*) >= 10
