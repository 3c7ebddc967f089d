WITH marked AS (
    SELECT *,
        (vehicle_count = lag(vehicle_count) OVER sensor
            AND average_speed = lag(average_speed) OVER sensor
            AND occupancy_rate = lag(occupancy_rate) OVER sensor) IS NOT true AS opens
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL
    WINDOW sensor AS (PARTITION BY sensor_id ORDER BY event_ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_ts, seq) AS run
    FROM marked
)
SELECT sensor_id,
    min(seq) FILTER (opens) AS first_seq,
    min(event_ts) AS started_at,
    max(event_ts) AS last_at,
    count(*) AS n_readings,
    vehicle_count, average_speed, occupancy_rate
FROM numbered
GROUP BY sensor_id, run, vehicle_count, average_speed, occupancy_rate
HAVING count(*) >= 6
