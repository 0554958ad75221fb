-- Errors of known machines per factory, stored error code and UTC day.
SELECT m.factory_id, e.error_code, CAST(e.event_time AS DATE) AS event_date, count(*) AS n_errors
FROM (SELECT DISTINCT ON (event_id) * FROM machine_events) e JOIN machines m USING (machine_id)
WHERE upper(trim(e.event_type)) = 'ERROR'
GROUP BY 1, 2, 3
