-- Violations of the event contract per distinct event.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_type AS t, payload FROM machine_events),
f AS (
  SELECT * FROM (VALUES ('START', 'speed', 'int'), ('STOP', 'reason', 'string'), ('ERROR', 'temp', 'number'),
                        ('ERROR', 'severity', 'string'), ('HEARTBEAT', 'vibration', 'number'),
                        ('HEARTBEAT', 'amp', 'number')) v(t, name, kind)
),
ok AS (SELECT * FROM e WHERE t IN ('START', 'STOP', 'ERROR', 'HEARTBEAT') AND payload IS NOT NULL
         AND json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT event_id, 'unknown_event_type' AS violation FROM e WHERE t NOT IN ('START', 'STOP', 'ERROR', 'HEARTBEAT')
UNION ALL
SELECT event_id, 'null_payload' FROM e WHERE t IN ('START', 'STOP', 'ERROR', 'HEARTBEAT') AND payload IS NULL
UNION ALL
SELECT event_id, 'unparsable_payload' FROM e WHERE t IN ('START', 'STOP', 'ERROR', 'HEARTBEAT') AND payload IS NOT NULL
  AND NOT (json_valid(payload) AND json_type(payload) = 'OBJECT')
UNION ALL
SELECT ok.event_id,
       CASE WHEN json_type(ok.payload, '$.' || f.name) IS NULL OR json_type(ok.payload, '$.' || f.name) = 'NULL'
            THEN 'missing:' || f.name ELSE 'mistyped:' || f.name END
FROM ok JOIN f ON f.t = ok.t
WHERE json_type(ok.payload, '$.' || f.name) IS NULL OR json_type(ok.payload, '$.' || f.name) = 'NULL'
   OR NOT (CASE f.kind WHEN 'int' THEN json_type(ok.payload, '$.' || f.name) IN ('BIGINT', 'UBIGINT')
                       WHEN 'number' THEN json_type(ok.payload, '$.' || f.name) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                       ELSE json_type(ok.payload, '$.' || f.name) = 'VARCHAR' END)
