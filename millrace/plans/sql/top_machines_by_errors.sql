-- The ten machines with the most errors, ties by machine_id.
WITH c AS (
  SELECT machine_id, count(*) FILTER (WHERE upper(trim(event_type)) = 'ERROR') AS n_errors
  FROM (SELECT DISTINCT ON (event_id) * FROM machine_events) GROUP BY machine_id
)
SELECT CAST(row_number() OVER (ORDER BY n_errors DESC, machine_id) AS INTEGER) AS rank, machine_id, n_errors
FROM c ORDER BY n_errors DESC, machine_id LIMIT 10
