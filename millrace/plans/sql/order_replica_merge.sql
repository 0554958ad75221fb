-- The replica after merging the captured changes: the later extract's distinct rows.
SELECT DISTINCT order_id, product_id, machine_id, order_start_time, order_end_time, planned_qty, actual_qty, order_status FROM production_orders
