SELECT seq, sensor_id, event_ts, road_id, zone_name, road_type,
    vehicle_count, average_speed, occupancy_rate, count(*) OVER same AS copies
FROM {{finite_readings}}
WINDOW same AS (
    PARTITION BY sensor_id, event_ts, CASE WHEN sensor_id IS NULL OR event_ts IS NULL THEN seq END
)
QUALIFY row_number() OVER (same ORDER BY seq DESC) = 1
