SELECT road_id, zone_name, road_type, seq, sensor_id, event_ts,
    vehicle_count, average_speed, occupancy_rate,
    CASE WHEN vehicle_count >= 80 THEN 'red' WHEN vehicle_count >= 50 THEN 'yellow'
        WHEN vehicle_count < 50 THEN 'green' END AS vehicle_band,
    CASE WHEN average_speed >= 50 THEN 'green' WHEN average_speed >= 30 THEN 'yellow'
        WHEN average_speed < 30 THEN 'red' END AS speed_band,
    CASE WHEN occupancy_rate >= 85 THEN 'red' WHEN occupancy_rate >= 70 THEN 'orange'
        WHEN occupancy_rate >= 50 THEN 'yellow' WHEN occupancy_rate < 50 THEN 'green'
        END AS occupancy_band
FROM {{snapshot}}
