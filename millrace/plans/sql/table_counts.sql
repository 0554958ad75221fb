-- Stored rows per table.
SELECT 'machines' AS table_name, count(*) AS n_rows FROM machines
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'production_orders', count(*) FROM production_orders
UNION ALL SELECT 'production_orders_prior', count(*) FROM production_orders_prior
UNION ALL SELECT 'order_actions', count(*) FROM order_actions
UNION ALL SELECT 'machine_events', count(*) FROM machine_events
UNION ALL SELECT 'raw_changes', count(*) FROM raw_changes
