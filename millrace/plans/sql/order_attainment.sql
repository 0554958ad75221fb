-- Completed orders of known machines and products: attainment and cost, rolled up.
WITH o AS (
  SELECT DISTINCT * FROM production_orders WHERE order_status = 'COMPLETED' AND actual_qty IS NOT NULL
)
SELECT m.factory_id, p.category, count(*) AS n_orders,
       CAST(sum(o.planned_qty) AS BIGINT) AS planned_qty, CAST(sum(o.actual_qty) AS BIGINT) AS actual_qty,
       sum(o.actual_qty) / sum(o.planned_qty) AS attainment,
       CAST(sum(o.actual_qty * p.unit_cost) AS DECIMAL(38, 2)) AS actual_cost
FROM o JOIN machines m USING (machine_id) JOIN products p USING (product_id)
GROUP BY ROLLUP (m.factory_id, p.category)
