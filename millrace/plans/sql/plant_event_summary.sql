-- Per factory and machine type: distinct events of known machines, their errors, and
-- the highest JSON-number "temp" of an ERROR payload that is a JSON object.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, upper(trim(event_type)) AS t, payload
  FROM machine_events
)
SELECT m.factory_id, m.machine_type,
       count(*) AS n_events,
       count(*) FILTER (WHERE t = 'ERROR') AS n_errors,
       max(CASE WHEN t = 'ERROR' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(payload, '$.temp') AS DOUBLE) END) AS max_error_temp
FROM e JOIN machines m USING (machine_id)
GROUP BY m.factory_id, m.machine_type
