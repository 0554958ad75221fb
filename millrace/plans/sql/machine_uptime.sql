-- Seconds RUNNING and STOPPED by reason per machine from collapsed START/STOP sequences.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t, payload
  FROM machine_events
), s AS (
  SELECT *, lag(t) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS pt
  FROM e WHERE t IN ('START', 'STOP') AND event_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'
), k AS (
  SELECT *, lead(event_time) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS nt
  FROM s WHERE pt IS NULL OR pt <> t
)
SELECT machine_id,
       CASE WHEN t = 'START' THEN 'RUNNING' ELSE 'STOPPED' END AS state,
       CASE WHEN t = 'STOP' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.reason') = 'VARCHAR' THEN json_extract_string(payload, '$.reason') END AS reason,
       sum((epoch_us(coalesce(nt, TIMESTAMPTZ '2026-03-31 00:00:00+00')) - epoch_us(event_time)) / 1e6) AS seconds
FROM k GROUP BY 1, 2, 3
