-- Rows and columns of each typed operational table after loading its extract.
SELECT 'machines' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM machines
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'production_orders', count(*), 8 FROM production_orders
UNION ALL SELECT 'machine_events', count(*), 6 FROM machine_events
