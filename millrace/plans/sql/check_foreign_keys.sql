-- Distinct child rows whose non-null reference has no parent.
SELECT DISTINCT 'production_orders.product_id' AS relation, order_id AS child_id, product_id AS missing_id
FROM production_orders o WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
UNION
SELECT DISTINCT 'production_orders.machine_id', order_id, machine_id
FROM production_orders o WHERE machine_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = o.machine_id)
UNION
SELECT DISTINCT 'machine_events.machine_id', event_id, machine_id
FROM machine_events e WHERE machine_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = e.machine_id)
