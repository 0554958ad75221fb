-- Orders of the newest extract that the earlier extract holds too, with the rows stored of each.
SELECT order_id, count(*) AS n_stored
FROM production_orders_prior WHERE order_id IN (SELECT order_id FROM production_orders)
GROUP BY order_id
