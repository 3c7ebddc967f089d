-- The readings with a valid time.
SELECT * FROM {{finite_readings}} WHERE event_ts IS NOT NULL
