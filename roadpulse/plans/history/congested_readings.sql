SELECT * EXCLUDE (event_ts, is_congested) FROM {{finite_readings}} WHERE is_congested
