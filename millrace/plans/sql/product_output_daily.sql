-- Units and cost produced per product and UTC completion day.
WITH o AS (SELECT DISTINCT * FROM production_orders
           WHERE order_status = 'COMPLETED' AND order_end_time IS NOT NULL AND actual_qty IS NOT NULL),
     g AS (SELECT product_id, CAST(order_end_time AS DATE) AS end_date, count(*) AS n_orders,
                  CAST(sum(actual_qty) AS BIGINT) AS actual_qty FROM o GROUP BY 1, 2)
SELECT g.*, CAST(g.actual_qty * p.unit_cost AS DECIMAL(38, 2)) AS output_cost
FROM g LEFT JOIN products p USING (product_id)
