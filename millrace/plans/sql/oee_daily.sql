-- Per machine and UTC day: running and observed seconds of the collapsed START/STOP
-- states split at midnight, mean START speed over 180, and the actual-over-planned
-- quantity of orders completed that day; oee is their product.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, machine_id, event_time, upper(trim(event_type)) AS t, payload
  FROM machine_events
), s AS (
  SELECT *, lag(t) OVER (PARTITION BY machine_id ORDER BY event_time, event_id) AS pt
  FROM e WHERE t IN ('START', 'STOP') AND event_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'
), k AS (
  SELECT machine_id, t, event_time AS st,
         coalesce(lead(event_time) OVER (PARTITION BY machine_id ORDER BY event_time, event_id),
                  TIMESTAMPTZ '2026-03-31 00:00:00+00') AS en
  FROM s WHERE pt IS NULL OR pt <> t
), d AS (
  SELECT machine_id, t, st, en,
         unnest(generate_series(CAST(CAST(st AS DATE) AS TIMESTAMP),
                                CAST(CAST(en - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS dstart
  FROM k WHERE en > st
), states AS (
  SELECT machine_id, CAST(dstart AS DATE) AS day,
         sum(CASE WHEN t = 'START' THEN (epoch_us(least(en, CAST(dstart AS TIMESTAMPTZ) + INTERVAL 1 DAY))
                                        - epoch_us(greatest(st, CAST(dstart AS TIMESTAMPTZ)))) / 1e6 ELSE 0 END) AS running_seconds,
         sum((epoch_us(least(en, CAST(dstart AS TIMESTAMPTZ) + INTERVAL 1 DAY))
              - epoch_us(greatest(st, CAST(dstart AS TIMESTAMPTZ)))) / 1e6) AS observed_seconds
  FROM d GROUP BY 1, 2
), speed AS (
  SELECT machine_id, CAST(event_time AS DATE) AS day, avg(CAST(json_extract(payload, '$.speed') AS INTEGER)) AS avg_speed
  FROM e WHERE t = 'START' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.speed') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(payload, '$.speed') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY 1, 2
), q AS (
  SELECT machine_id, CAST(order_end_time AS DATE) AS day, count(*) AS orders_completed,
         sum(actual_qty) / sum(planned_qty) AS quality
  FROM (SELECT DISTINCT order_id, machine_id, order_end_time, planned_qty, actual_qty, order_status FROM production_orders)
  WHERE order_status = 'COMPLETED' AND order_end_time IS NOT NULL AND actual_qty IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(states.machine_id, speed.machine_id, q.machine_id) AS machine_id,
         coalesce(states.day, speed.day, q.day) AS day,
         coalesce(running_seconds, 0) AS running_seconds, coalesce(observed_seconds, 0) AS observed_seconds,
         CASE WHEN observed_seconds > 0 THEN running_seconds / observed_seconds END AS availability,
         avg_speed, avg_speed / 180.0 AS performance, coalesce(orders_completed, 0) AS orders_completed, quality
  FROM states FULL OUTER JOIN speed ON states.machine_id = speed.machine_id AND states.day = speed.day
  FULL OUTER JOIN q ON coalesce(states.machine_id, speed.machine_id) = q.machine_id
                   AND coalesce(states.day, speed.day) = q.day
)
SELECT *, availability * performance * quality AS oee FROM j
