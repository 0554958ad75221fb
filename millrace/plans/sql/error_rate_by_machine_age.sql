-- Errors per 1000 events by machine type and whole years of age at 2026-03-31.
WITH per AS (
  SELECT machine_id, count(*) AS n_events, count(*) FILTER (WHERE upper(trim(event_type)) = 'ERROR') AS n_errors
  FROM (SELECT DISTINCT ON (event_id) * FROM machine_events) GROUP BY machine_id
)
SELECT machine_type, CAST(floor((DATE '2026-03-31' - install_date) / 365) AS INTEGER) AS age_years,
       count(*) AS n_machines, CAST(coalesce(sum(n_events), 0) AS BIGINT) AS n_events,
       CAST(coalesce(sum(n_errors), 0) AS BIGINT) AS n_errors,
       CASE WHEN coalesce(sum(n_events), 0) > 0 THEN 1000.0 * sum(n_errors) / sum(n_events) END AS errors_per_1000
FROM machines LEFT JOIN per USING (machine_id) GROUP BY 1, 2
