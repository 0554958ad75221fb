-- Each event with its machine and the order running at that moment on that machine.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, machine_id, upper(trim(event_type)) AS event_type, event_time FROM machine_events),
     o AS (SELECT DISTINCT * FROM production_orders),
     c AS (
       SELECT e.event_id, o.order_id, o.product_id,
              row_number() OVER (PARTITION BY e.event_id ORDER BY o.order_start_time DESC, o.order_id DESC) AS rn
       FROM e JOIN o ON o.machine_id = e.machine_id AND o.order_start_time <= e.event_time
                    AND (o.order_end_time IS NULL OR e.event_time < o.order_end_time)
     )
SELECT e.event_id, e.machine_id, e.event_type, e.event_time, m.factory_id, m.machine_type,
       c.order_id, c.product_id, p.category
FROM e LEFT JOIN machines m USING (machine_id)
       LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (event_id)
       LEFT JOIN products p ON p.product_id = c.product_id
