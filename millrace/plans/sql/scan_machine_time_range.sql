-- Events of machines 7, 12 and 13 in [2026-03-10, 2026-03-12) UTC, copies kept.
SELECT * FROM machine_events
WHERE machine_id IN (7, 12, 13)
  AND event_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-12 00:00:00+00'
