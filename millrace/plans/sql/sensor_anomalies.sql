-- Heartbeat vibration more than 3 sample deviations from the mean of the 20 readings before it.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, payload FROM machine_events
  WHERE upper(trim(event_type)) = 'HEARTBEAT'
), r AS (
  SELECT event_id, machine_id, event_time, CAST(json_extract(payload, '$.vibration') AS DOUBLE) AS vibration
  FROM e WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.vibration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), w AS (
  SELECT *, avg(vibration) OVER win AS prev_mean, stddev_samp(vibration) OVER win AS prev_std,
         count(vibration) OVER win AS n
  FROM r WINDOW win AS (PARTITION BY machine_id ORDER BY event_time, event_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT event_id, machine_id, event_time, vibration, prev_mean, prev_std FROM w
WHERE n = 20 AND prev_std > 0 AND abs(vibration - prev_mean) > 3 * prev_std
