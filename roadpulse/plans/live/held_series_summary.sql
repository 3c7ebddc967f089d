WITH weighted AS (
    SELECT *, (floor(until_us / 2000000) - ceil(from_us / 2000000) + 1)::BIGINT AS ticks
    FROM {{held}}
)
SELECT road_id, zone_name, road_type,
    sum(ticks)::BIGINT AS n_ticks,
    sum(vehicle_count::HUGEINT * ticks) / sum(ticks) FILTER (vehicle_count IS NOT NULL)
        AS mean_vehicles,
    max(vehicle_count) AS max_vehicles,
    sum(average_speed * ticks) / sum(ticks) FILTER (average_speed IS NOT NULL) AS mean_speed,
    min(average_speed) AS min_speed
FROM weighted
WHERE ticks > 0
GROUP BY road_id, zone_name, road_type
