-- Ten-minute windows (aligned to midnight UTC) with at least three errors of a machine.
SELECT machine_id, to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start, count(*) AS n_errors
FROM (SELECT DISTINCT ON (event_id) * FROM machine_events)
WHERE upper(trim(event_type)) = 'ERROR'
GROUP BY 1, 2 HAVING count(*) >= 3
