SELECT (partition_id << 48) + msg_offset AS seq,
    sensor_id, road_id, road_type, zone_name,
    vehicle_count, average_speed, occupancy_rate, event_time,
    appended_at AS received_at, partition_id, msg_offset
FROM {{messages}}
WHERE NOT rejected
