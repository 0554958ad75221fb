-- Distinct events per UTC day and normalised type.
SELECT CAST(event_time AS DATE) AS event_date, upper(trim(event_type)) AS event_type, count(*) AS n_events
FROM (SELECT DISTINCT ON (event_id) * FROM machine_events)
GROUP BY 1, 2
