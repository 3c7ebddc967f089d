SELECT sensor_id, road_id, zone_name, kept_type, road_type AS latest_type, exported_sensor_id,
    is_hidden, road_type IS DISTINCT FROM kept_type AS is_retyped, is_congested AS congested
FROM {{holders}}
WHERE is_hidden OR is_retyped
