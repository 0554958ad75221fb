-- Machines with two or more distinct RUNNING orders, ids ascending.
SELECT machine_id, count(*) AS n_running, list(order_id ORDER BY order_id) AS order_ids
FROM (SELECT DISTINCT * FROM production_orders WHERE order_status = 'RUNNING')
GROUP BY machine_id HAVING count(*) >= 2
