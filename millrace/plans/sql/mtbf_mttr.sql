-- Mean hours between consecutive errors; mean minutes from an error to the next later START.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t FROM machine_events
), errs AS (
  SELECT machine_id, event_time,
         lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS prev,
         (SELECT min(s.event_time) FROM e s WHERE s.machine_id = x.machine_id AND s.t = 'START'
             AND s.event_time > x.event_time) AS next_start
  FROM e x WHERE t = 'ERROR'
)
SELECT machine_id, count(*) AS n_errors,
       avg((epoch_us(event_time) - epoch_us(prev)) / 3600e6) AS mtbf_hours,
       avg((epoch_us(next_start) - epoch_us(event_time)) / 60e6) AS mttr_minutes
FROM errs GROUP BY machine_id
