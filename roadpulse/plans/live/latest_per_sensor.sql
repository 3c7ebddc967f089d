SELECT sensor_id, road_id, zone_name,
    concat(sensor_id, '-', road_id, '-', zone_name) AS holder_key,
    road_type, seq, event_ts, vehicle_count, average_speed, occupancy_rate
FROM {{holders}}
