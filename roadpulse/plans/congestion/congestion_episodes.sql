WITH marked AS (
    SELECT *, lead(event_ts) OVER sensor AS next_ts,
        (lag(is_congested) OVER sensor
            AND event_ts <= lag(event_ts) OVER sensor + INTERVAL 30 MINUTE) IS NOT true AS opens
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL
    WINDOW sensor AS (PARTITION BY sensor_id ORDER BY event_ts, seq)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_ts, seq) AS episode_no
    FROM marked
    WHERE is_congested
)
SELECT sensor_id, episode_no,
    min(event_ts) AS started_at,
    max(event_ts) AS last_at,
    last(CASE WHEN next_ts <= event_ts + INTERVAL 30 MINUTE THEN next_ts END ORDER BY event_ts, seq)
        AS cleared_at,
    count(*) AS n_readings,
    min(average_speed) AS min_speed,
    max(occupancy_rate) AS max_occupancy
FROM numbered
GROUP BY sensor_id, episode_no
