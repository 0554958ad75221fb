-- Events and errors per machine and UTC day window.
SELECT machine_id, CAST(CAST(event_time AS DATE) AS TIMESTAMPTZ) AS window_start,
       CAST(CAST(event_time AS DATE) AS TIMESTAMPTZ) + INTERVAL 1 DAY AS window_end,
       count(*) AS n_events, count(*) FILTER (WHERE upper(trim(event_type)) = 'ERROR') AS n_errors
FROM (SELECT DISTINCT ON (event_id) * FROM machine_events)
GROUP BY 1, 2, 3
