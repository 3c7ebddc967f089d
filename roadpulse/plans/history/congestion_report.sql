SELECT event_time, road_id, zone_name, average_speed, occupancy_rate
FROM {{finite_readings}}
WHERE is_congested
