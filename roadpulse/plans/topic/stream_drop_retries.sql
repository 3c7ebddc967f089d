SELECT DISTINCT sensor_id, road_id, road_type, zone_name,
    vehicle_count, average_speed, occupancy_rate, event_time
FROM {{messages}}
WHERE NOT rejected
