-- Machines with no RUNNING order.
SELECT * FROM machines m
WHERE NOT EXISTS (SELECT 1 FROM production_orders o WHERE o.machine_id = m.machine_id AND o.order_status = 'RUNNING')
