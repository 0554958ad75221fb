-- Versions of each order across the 2026-03-24 and 2026-03-31 extracts, with validity.
WITH p AS (SELECT DISTINCT * FROM production_orders_prior),
     c AS (SELECT DISTINCT * FROM production_orders),
     j AS (
       SELECT p.order_id AS pk, c.order_id AS ck, p AS prow, c AS crow,
              p.order_id IS NOT NULL AND c.order_id IS NOT NULL
              AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.machine_id IS NOT DISTINCT FROM c.machine_id
              AND p.order_start_time IS NOT DISTINCT FROM c.order_start_time
              AND p.order_end_time IS NOT DISTINCT FROM c.order_end_time
              AND p.planned_qty IS NOT DISTINCT FROM c.planned_qty AND p.actual_qty IS NOT DISTINCT FROM c.actual_qty
              AND p.order_status IS NOT DISTINCT FROM c.order_status AS same
       FROM p FULL OUTER JOIN c ON p.order_id = c.order_id
     )
SELECT prow.*, TIMESTAMPTZ '2026-03-24 00:00:00+00' AS valid_from,
       CASE WHEN same THEN NULL ELSE TIMESTAMPTZ '2026-03-31 00:00:00+00' END AS valid_to, same AS is_current
FROM j WHERE pk IS NOT NULL
UNION ALL
SELECT crow.*, TIMESTAMPTZ '2026-03-31 00:00:00+00', CAST(NULL AS TIMESTAMPTZ), true
FROM j WHERE ck IS NOT NULL AND NOT same
