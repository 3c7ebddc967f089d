-- The samples of the last five minutes.
SELECT * FROM {{samples}} QUALIFY sample_ts >= max(sample_ts) OVER () - INTERVAL 5 MINUTE
