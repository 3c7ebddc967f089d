SELECT sensor_id, road_id, zone_name, partition_id, msg_offset, event_ts,
    vehicle_count, average_speed, occupancy_rate
FROM (SELECT *, {{clock}} AS event_ts FROM {{messages}})
WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, road_id, zone_name
    ORDER BY event_ts DESC, partition_id DESC, msg_offset DESC
) = 1
