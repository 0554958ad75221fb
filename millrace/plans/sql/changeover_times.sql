WITH o AS (SELECT DISTINCT * FROM production_orders),
pairs AS (
  SELECT a.product_id AS before_id, b.product_id AS after_id, date_diff('microsecond', a.order_end_time, b.order_start_time) / 60e6 AS minutes,
    row_number() OVER (PARTITION BY a.order_id ORDER BY b.order_start_time, b.order_id) AS place
  FROM o a JOIN o b ON a.machine_id = b.machine_id AND a.order_id <> b.order_id AND b.order_start_time >= a.order_end_time)
SELECT p.category AS from_category, q.category AS to_category, count(*) AS n_changeovers, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM pairs JOIN products p ON p.product_id = before_id JOIN products q ON q.product_id = after_id
WHERE place = 1 GROUP BY ALL
