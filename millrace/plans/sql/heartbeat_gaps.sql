-- Consecutive heartbeats of a machine more than 12 hours apart.
WITH h AS (
  SELECT machine_id, event_id, event_time,
         lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS prev
  FROM (SELECT DISTINCT ON (event_id) * FROM machine_events)
  WHERE upper(trim(event_type)) = 'HEARTBEAT'
)
SELECT machine_id, prev AS gap_start, event_time AS gap_end,
       (epoch_us(event_time) - epoch_us(prev)) / 3600e6 AS gap_hours
FROM h WHERE prev IS NOT NULL AND (epoch_us(event_time) - epoch_us(prev)) / 3600e6 > 12
