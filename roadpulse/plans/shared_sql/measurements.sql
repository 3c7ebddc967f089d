-- The queued measurements as readings, each with its JSON payload.
WITH conformed AS (
    SELECT measure_id, sensor_id, road_id, road_type, zone_name, vehicle_count,
        speed_kmh::DOUBLE AS average_speed,
        occupancy_pct::DOUBLE AS occupancy_rate,
        replace(make_timestamp(epoch_us(measured_at))::VARCHAR, ' ', 'T') AS event_time
    FROM sensor_measures
)
SELECT *,
    json_object(
        'sensorId', sensor_id, 'roadId', road_id, 'roadType', road_type, 'zone', zone_name,
        'vehicleCount', vehicle_count, 'averageSpeed', average_speed,
        'occupancyRate', occupancy_rate, 'eventTime', event_time
    )::VARCHAR AS payload
FROM conformed
