-- Per machine type, mean and sample deviation of heartbeat vibration and amp before
-- 2026-03-22 00:00 UTC; later heartbeats scored as z-scores, anomalous beyond 3.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM machine_events
), r AS (
  SELECT e.event_id, e.machine_id, m.machine_type, e.event_time,
         CASE WHEN json_type(p, '$.vibration') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(p, '$.vibration') AS DOUBLE) END AS vibration,
         CASE WHEN json_type(p, '$.amp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(p, '$.amp') AS DOUBLE) END AS amp
  FROM e JOIN machines m USING (machine_id) WHERE e.t = 'HEARTBEAT'
), model AS (
  SELECT machine_type, avg(vibration) AS mv, stddev_samp(vibration) AS sv, avg(amp) AS ma, stddev_samp(amp) AS sa
  FROM r WHERE event_time < TIMESTAMPTZ '2026-03-22 00:00:00+00' GROUP BY machine_type
), s AS (
  SELECT r.*, CASE WHEN sv > 0 THEN (vibration - mv) / sv END AS z_vibration,
         CASE WHEN sa > 0 THEN (amp - ma) / sa END AS z_amp
  FROM r JOIN model USING (machine_type) WHERE event_time >= TIMESTAMPTZ '2026-03-22 00:00:00+00'
)
SELECT event_id, machine_id, machine_type, event_time, vibration, amp, z_vibration, z_amp,
       coalesce(abs(z_vibration) > 3, false) OR coalesce(abs(z_amp) > 3, false) AS anomaly
FROM s
