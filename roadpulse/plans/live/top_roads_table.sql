SELECT place, road_id, zone_name, road_type, vehicle_count AS vehicles,
    CASE WHEN vehicles >= 70 THEN 'red' WHEN vehicles >= 30 THEN 'yellow' ELSE 'green' END AS band,
    sum(vehicles) OVER ()::BIGINT AS top_total
FROM {{top_series}}
