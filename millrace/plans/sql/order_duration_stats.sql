-- Hours from start to end of completed orders per category.
WITH o AS (SELECT DISTINCT * FROM production_orders WHERE order_status = 'COMPLETED' AND order_end_time IS NOT NULL),
     d AS (SELECT p.category, (epoch_us(order_end_time) - epoch_us(order_start_time)) / 3600e6 AS h
           FROM o JOIN products p USING (product_id))
SELECT category, count(*) AS n_orders, avg(h) AS avg_hours, min(h) AS min_hours, max(h) AS max_hours
FROM d GROUP BY category
