SELECT seq, road_id, event_ts,
    count(*) OVER recent AS n_readings,
    (sum(vehicle_count) OVER recent)::BIGINT AS vehicles,
    avg(average_speed) OVER recent AS avg_speed
FROM {{timed_once}}
WHERE road_id IS NOT NULL
WINDOW recent AS (PARTITION BY road_id ORDER BY event_ts RANGE INTERVAL 5 MINUTE PRECEDING)
