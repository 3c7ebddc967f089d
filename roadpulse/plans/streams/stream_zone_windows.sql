WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
        received_at > window_start + INTERVAL 15 MINUTE AS is_late
    FROM {{timed}}
)
SELECT zone_name, window_start,
    count(*) FILTER (NOT is_late) AS n_readings,
    count(*) FILTER (is_late) AS n_late,
    sum(vehicle_count) FILTER (NOT is_late)::BIGINT AS total_vehicles,
    avg(occupancy_rate) FILTER (NOT is_late) AS avg_occupancy
FROM windowed
GROUP BY zone_name, window_start
