-- Top-level payload keys per normalised event type, event counts and contract standing.
WITH e AS (
  SELECT DISTINCT ON (event_id) upper(trim(event_type)) AS event_type, payload FROM machine_events
), k AS (
  SELECT event_type, unnest(json_keys(payload)) AS payload_key FROM e
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT event_type, payload_key, count(*) AS n_events,
       (event_type, payload_key) IN (('START', 'speed'), ('STOP', 'reason'), ('ERROR', 'temp'), ('ERROR', 'severity'),
                                     ('HEARTBEAT', 'vibration'), ('HEARTBEAT', 'amp')) AS in_contract
FROM k GROUP BY 1, 2
