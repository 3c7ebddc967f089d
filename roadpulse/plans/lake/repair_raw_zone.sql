WITH copies AS (
    SELECT partition_id, msg_offset, sensor_id, road_id, road_type, zone_name,
        vehicle_count, average_speed, occupancy_rate, event_time
    FROM {{messages}} JOIN {{positions}} USING (partition_id)
    WHERE NOT rejected AND group_name = 'raw-lander' AND msg_offset < next_offset
    UNION ALL
    SELECT NULL, NULL, sensor_id, road_id, road_type, zone_name,
        vehicle_count, average_speed, occupancy_rate, event_time
    FROM {{file_readings}}
)
SELECT *
FROM copies
WINDOW reading AS (
    PARTITION BY sensor_id, road_id, road_type, zone_name,
        vehicle_count, average_speed, occupancy_rate, event_time
)
QUALIFY msg_offset IS NOT NULL
    AND row_number() OVER (reading ORDER BY partition_id NULLS LAST, msg_offset)
        > count(*) FILTER (msg_offset IS NULL) OVER reading
