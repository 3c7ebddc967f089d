-- The dashboard panels that combine several series.
SELECT 'congested' AS panel, NULL AS road_id, NULL AS zone_name, NULL AS road_type,
    count(*) FILTER (is_congested)::DOUBLE AS kpi_value
FROM {{snapshot}}
UNION ALL
SELECT 'top_roads', road_id, zone_name, road_type, vehicle_count FROM {{top_series}}
UNION ALL
SELECT 'zone_vehicles', NULL, zone_name, NULL, sum(vehicle_count)
FROM {{snapshot}}
GROUP BY zone_name
UNION ALL
SELECT 'road_type_speed', NULL, NULL, road_type, avg(average_speed)
FROM {{snapshot}}
GROUP BY road_type
