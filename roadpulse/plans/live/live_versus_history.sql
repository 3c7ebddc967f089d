WITH history AS (
    SELECT road_id,
        avg(average_speed) AS history_speed, sum(vehicle_count)::BIGINT AS history_vehicles
    FROM {{finite_readings}}
    GROUP BY road_id
)
SELECT history.*,
    count(seq) AS n_series,
    avg(average_speed) AS live_speed,
    sum(vehicle_count)::BIGINT AS live_vehicles,
    live_speed / nullif(history_speed, 0) AS speed_ratio
FROM history LEFT JOIN {{snapshot}} AS live ON live.road_id IS NOT DISTINCT FROM history.road_id
GROUP BY history.road_id, history_speed, history_vehicles
