-- Typed readings per distinct event, chosen by the normalised event type.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, upper(trim(event_type)) AS t,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM machine_events
)
SELECT event_id,
  CASE WHEN t = 'START' AND json_type(p, '$.speed') IN ('BIGINT', 'UBIGINT')
            AND CAST(json_extract(p, '$.speed') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(p, '$.speed') AS INTEGER) END AS speed,
  CASE WHEN t = 'STOP' AND json_type(p, '$.reason') = 'VARCHAR' THEN json_extract_string(p, '$.reason') END AS reason,
  CASE WHEN t = 'ERROR' AND json_type(p, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract(p, '$.temp') AS DOUBLE) END AS temp,
  CASE WHEN t = 'ERROR' AND json_type(p, '$.severity') = 'VARCHAR' THEN json_extract_string(p, '$.severity') END AS severity,
  CASE WHEN t = 'HEARTBEAT' AND json_type(p, '$.vibration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract(p, '$.vibration') AS DOUBLE) END AS vibration,
  CASE WHEN t = 'HEARTBEAT' AND json_type(p, '$.amp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract(p, '$.amp') AS DOUBLE) END AS amp
FROM e
