-- Per machine and UTC day: counts by type and key readings.
WITH e AS (
  SELECT DISTINCT ON (event_id) machine_id, event_time, upper(trim(event_type)) AS t,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM machine_events
)
SELECT machine_id, CAST(event_time AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE t = 'START') AS n_starts, count(*) FILTER (WHERE t = 'STOP') AS n_stops,
       count(*) FILTER (WHERE t = 'ERROR') AS n_errors, count(*) FILTER (WHERE t = 'HEARTBEAT') AS n_heartbeats,
       avg(CASE WHEN t = 'HEARTBEAT' AND json_type(p, '$.vibration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(p, '$.vibration') AS DOUBLE) END) AS avg_vibration,
       max(CASE WHEN t = 'HEARTBEAT' AND json_type(p, '$.amp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(p, '$.amp') AS DOUBLE) END) AS max_amp,
       max(CASE WHEN t = 'ERROR' AND json_type(p, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(p, '$.temp') AS DOUBLE) END) AS max_temp
FROM e GROUP BY 1, 2
