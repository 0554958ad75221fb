-- Distinct OPEN requests numbered after the largest order_id, by action_time then action_id.
SELECT action_id,
       (SELECT max(order_id) FROM production_orders) + row_number() OVER (ORDER BY action_time, action_id) AS order_id
FROM (SELECT DISTINCT * FROM order_actions WHERE action = 'OPEN')
