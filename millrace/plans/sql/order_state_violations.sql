-- Contradictions among an order's status, times and quantities.
WITH o AS (SELECT DISTINCT * FROM production_orders)
SELECT DISTINCT order_id, v AS violation FROM (
  SELECT order_id, unnest([
    CASE WHEN order_status IS NULL OR order_status NOT IN ('RUNNING', 'COMPLETED') THEN 'unknown_status' END,
    CASE WHEN order_status = 'RUNNING' AND (order_end_time IS NOT NULL OR actual_qty IS NOT NULL) THEN 'running_with_end' END,
    CASE WHEN order_status = 'COMPLETED' AND order_end_time IS NULL THEN 'completed_without_end' END,
    CASE WHEN order_status = 'COMPLETED' AND actual_qty IS NULL THEN 'completed_without_actual' END,
    CASE WHEN order_end_time < order_start_time THEN 'end_before_start' END,
    CASE WHEN planned_qty < 50 OR planned_qty > 500 THEN 'planned_out_of_range' END,
    CASE WHEN actual_qty < 0 OR actual_qty > floor(planned_qty * 1.05) THEN 'actual_out_of_range' END
  ]) AS v FROM o
) WHERE v IS NOT NULL
