-- Per factory and UTC day: completed orders and units, errors and stops, of known machines.
WITH o AS (
  SELECT m.factory_id, CAST(order_end_time AS DATE) AS day, count(*) AS orders_completed,
         CAST(coalesce(sum(actual_qty), 0) AS BIGINT) AS actual_qty
  FROM (SELECT DISTINCT * FROM production_orders WHERE order_status = 'COMPLETED' AND order_end_time IS NOT NULL) x
  JOIN machines m USING (machine_id) GROUP BY 1, 2
), e AS (
  SELECT m.factory_id, CAST(event_time AS DATE) AS day,
         count(*) FILTER (WHERE upper(trim(event_type)) = 'ERROR') AS n_errors,
         count(*) FILTER (WHERE upper(trim(event_type)) = 'STOP') AS n_stops
  FROM (SELECT DISTINCT ON (event_id) * FROM machine_events) x JOIN machines m USING (machine_id)
  WHERE upper(trim(event_type)) IN ('ERROR', 'STOP') GROUP BY 1, 2
)
SELECT coalesce(o.factory_id, e.factory_id) AS factory_id, coalesce(o.day, e.day) AS day,
       coalesce(o.orders_completed, 0) AS orders_completed, coalesce(o.actual_qty, 0) AS actual_qty,
       coalesce(e.n_errors, 0) AS n_errors, coalesce(e.n_stops, 0) AS n_stops
FROM o FULL OUTER JOIN e ON o.factory_id = e.factory_id AND o.day = e.day
