-- Errors on each order's machine while it was open.
WITH o AS (SELECT DISTINCT * FROM production_orders),
     e AS (SELECT DISTINCT ON (event_id) * FROM machine_events WHERE upper(trim(event_type)) = 'ERROR')
SELECT o.order_id, o.machine_id,
       (SELECT count(*) FROM e WHERE e.machine_id = o.machine_id AND e.event_time >= o.order_start_time
          AND (o.order_end_time IS NULL OR e.event_time < o.order_end_time)) AS n_errors
FROM o
