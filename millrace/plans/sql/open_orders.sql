-- Distinct orders plus a RUNNING order per distinct OPEN request of a known product.
WITH r AS (
  SELECT DISTINCT * FROM order_actions a
  WHERE action = 'OPEN' AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = a.product_id)
)
SELECT * FROM (SELECT DISTINCT * FROM production_orders)
UNION ALL
SELECT (SELECT max(order_id) FROM production_orders) + row_number() OVER (ORDER BY action_time, action_id),
       product_id, machine_id, action_time, CAST(NULL AS TIMESTAMPTZ), planned_qty, CAST(NULL AS INTEGER), 'RUNNING'
FROM r
