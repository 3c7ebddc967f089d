SELECT sample_ts, metric_name,
    row_number() OVER (
        PARTITION BY sample_ts, metric_name
        ORDER BY sample_value DESC, road_id, zone_name, road_type, exporter
    ) AS place,
    exporter, road_id, zone_name, road_type, sample_value
FROM {{samples}}
WHERE metric_name IN ('traffic_vehicles', 'traffic_speed') AND sample_value IS NOT NULL
