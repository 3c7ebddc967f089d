SELECT road_id, zone_name, kept_type AS road_type, sensor_id,
    vehicle_count, average_speed, occupancy_rate
FROM {{holders}}
WHERE NOT is_hidden
