-- Every event row with four columns appended by name; error_code and payload null.
SELECT event_id, machine_id, event_type, event_time, CAST(NULL AS VARCHAR) AS error_code,
       CAST(NULL AS VARCHAR) AS payload FROM machine_events
