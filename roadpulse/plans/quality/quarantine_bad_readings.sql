SELECT DISTINCT seq,
    (sensor_id != '' AND road_id != '' AND road_type != '' AND zone_name != '') IS NOT true
        AS missing_label,
    vehicle_count IS NULL OR average_speed IS NULL OR occupancy_rate IS NULL AS missing_measure,
    (vehicle_count < 0 OR average_speed < 0 OR occupancy_rate NOT BETWEEN 0 AND 100) IS true
        AS out_of_range,
    event_ts IS NULL AS bad_time
FROM {{finite_readings}}
WHERE missing_label OR missing_measure OR out_of_range OR bad_time
