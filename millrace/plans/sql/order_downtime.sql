-- Running and stopped seconds of each order's machine while the order was open, and its main stop reason.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t, payload
  FROM machine_events
), s AS (
  SELECT *, lag(t) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS pt
  FROM e WHERE t IN ('START', 'STOP') AND event_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'
), k AS (
  SELECT *, lead(event_time, 1, TIMESTAMPTZ '2026-03-31 00:00:00+00')
              OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS nt
  FROM s WHERE pt IS NULL OR pt <> t
), o AS (
  SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM production_orders)
), spent AS (
  SELECT n, t,
         CASE WHEN t = 'STOP' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.reason') = 'VARCHAR'
              THEN upper(json_extract_string(payload, '$.reason')) END AS reason,
         epoch_us(least(nt, coalesce(order_end_time, TIMESTAMPTZ '2026-03-31 00:00:00+00')))
           - epoch_us(greatest(event_time, order_start_time)) AS us
  FROM o JOIN k ON k.machine_id = o.machine_id AND order_start_time < nt
    AND event_time < coalesce(order_end_time, TIMESTAMPTZ '2026-03-31 00:00:00+00')
), totals AS (
  SELECT n, sum(us) FILTER (t = 'START') AS running, sum(us) FILTER (t = 'STOP') AS stopped
  FROM spent WHERE us > 0 GROUP BY n
), reasons AS (
  SELECT n, reason, row_number() OVER (PARTITION BY n ORDER BY sum(us) DESC, reason) AS place
  FROM spent WHERE us > 0 AND reason IS NOT NULL GROUP BY n, reason
)
SELECT order_id, machine_id, coalesce(running, 0) / 1e6 AS running_seconds,
       coalesce(stopped, 0) / 1e6 AS stopped_seconds, reason AS main_reason
FROM o LEFT JOIN totals USING (n) LEFT JOIN (SELECT * FROM reasons WHERE place = 1) USING (n)
