SELECT road_id, zone_name, kept_type AS road_type,
    unnest(['traffic_speed', 'traffic_occupancy', 'traffic_vehicles']) AS metric_name,
    sensor_id,
    unnest([average_speed, occupancy_rate, vehicle_count]) AS gauge_value
FROM {{holders}}
WHERE NOT is_hidden
