SELECT sensor_id, event_ts AS silent_from,
    lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS back_at,
    epoch_us(coalesce(back_at, max(event_ts) OVER ())) - epoch_us(event_ts) AS silent_us
FROM {{timed}}
WHERE sensor_id IS NOT NULL
QUALIFY silent_us > 7200000000
