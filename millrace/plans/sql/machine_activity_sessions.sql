-- Sessions: a machine's events split where the gap exceeds 30 minutes.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t FROM machine_events
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_s
  FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY event_time, event_id)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY machine_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT machine_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE t = 'ERROR') AS n_errors
FROM s GROUP BY machine_id, sid
