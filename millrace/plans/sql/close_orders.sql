-- Each machine's first CLOSE (with a yield ratio) completes its latest RUNNING order.
WITH o AS (SELECT DISTINCT * FROM production_orders),
c AS (
  SELECT machine_id, action_time, yield_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY action_time, action_id) AS rn
    FROM (SELECT DISTINCT * FROM order_actions WHERE action = 'CLOSE' AND yield_ratio IS NOT NULL)
  ) WHERE rn = 1
),
t AS (
  SELECT order_id, c.action_time, c.yield_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY order_start_time DESC, order_id DESC) AS rn
    FROM o WHERE order_status = 'RUNNING'
  ) l JOIN c USING (machine_id) WHERE l.rn = 1
)
SELECT o.order_id, o.product_id, o.machine_id, o.order_start_time,
       CASE WHEN t.order_id IS NOT NULL THEN t.action_time ELSE o.order_end_time END AS order_end_time,
       o.planned_qty,
       CASE WHEN t.order_id IS NOT NULL THEN CAST(greatest(0, floor(o.planned_qty * t.yield_ratio)) AS INTEGER)
            ELSE o.actual_qty END AS actual_qty,
       CASE WHEN t.order_id IS NOT NULL THEN 'COMPLETED' ELSE o.order_status END AS order_status
FROM o LEFT JOIN t USING (order_id)
