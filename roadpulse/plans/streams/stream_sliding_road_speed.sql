WITH windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {{timed}}
)
SELECT road_id, window_start,
    count(*) AS n_readings,
    avg(average_speed) AS avg_speed,
    avg(is_congested::INT) AS congestion_rate
FROM windowed
GROUP BY road_id, window_start
