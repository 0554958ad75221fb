-- Machines without a heartbeat in the six hours before 2026-03-31 00:00 UTC.
WITH h AS (
  SELECT machine_id, max(event_time) AS last_heartbeat FROM machine_events
  WHERE upper(trim(event_type)) = 'HEARTBEAT' AND event_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY machine_id
)
SELECT m.machine_id, h.last_heartbeat,
       (epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(h.last_heartbeat)) / 3600e6 AS silent_hours
FROM machines m LEFT JOIN h USING (machine_id)
WHERE h.last_heartbeat IS NULL OR (epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(h.last_heartbeat)) / 3600e6 > 6
