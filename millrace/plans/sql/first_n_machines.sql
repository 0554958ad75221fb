-- The five lowest machine ids with their position.
SELECT *, CAST(row_number() OVER (ORDER BY machine_id) AS INTEGER) AS position
FROM machines ORDER BY machine_id LIMIT 5
