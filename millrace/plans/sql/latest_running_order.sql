-- Each machine's latest-started RUNNING order, ties to the highest order_id.
SELECT machine_id, order_id, planned_qty FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY order_start_time DESC, order_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM production_orders WHERE order_status = 'RUNNING')
) WHERE rn = 1
