SELECT partition_id, msg_offset, event_time, road_id, zone_name, average_speed, occupancy_rate
FROM {{messages}}
WHERE average_speed < 30 AND occupancy_rate > 50
