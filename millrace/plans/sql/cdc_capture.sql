-- Change rows turning the earlier orders extract into the later one, version 2.
WITH o AS (SELECT DISTINCT order_id, product_id, machine_id, order_start_time, order_end_time, planned_qty, actual_qty, order_status FROM production_orders_prior),
     n AS (SELECT DISTINCT order_id, product_id, machine_id, order_start_time, order_end_time, planned_qty, actual_qty, order_status FROM production_orders),
     j AS (SELECT coalesce(o.order_id, n.order_id) AS order_id,
                  CASE WHEN o.order_id IS NULL THEN NULL ELSE o END AS before,
                  CASE WHEN n.order_id IS NULL THEN NULL ELSE n END AS after
           FROM o FULL OUTER JOIN n ON o.order_id = n.order_id)
SELECT order_id,
       CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
       before, after, CAST(2 AS BIGINT) AS lsn
FROM j WHERE before IS NULL OR after IS NULL OR before IS DISTINCT FROM after
