-- Four columns of every stored event row.
SELECT event_id, machine_id, event_type, event_time FROM machine_events
