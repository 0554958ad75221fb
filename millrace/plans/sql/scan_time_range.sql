-- Events in [2026-03-10, 2026-03-11) UTC, copies kept.
SELECT * FROM machine_events
WHERE event_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-11 00:00:00+00'
