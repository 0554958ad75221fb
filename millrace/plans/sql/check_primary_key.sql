-- Key values held by several rows, and null keys, per operational table.
SELECT 'machines' AS table_name, machine_id AS key_value, count(*) AS n_rows FROM machines
  GROUP BY machine_id HAVING count(*) > 1 OR machine_id IS NULL
UNION ALL
SELECT 'products', product_id, count(*) FROM products
  GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'production_orders', order_id, count(*) FROM production_orders
  GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'machine_events', event_id, count(*) FROM machine_events
  GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL
