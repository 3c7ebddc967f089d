SELECT exporter, road_id, zone_name, road_type,
    max(sample_ts) FILTER (sample_value IS NOT NULL) AS sample_ts,
    arg_max(sample_value, sample_ts) FILTER (sample_value IS NOT NULL) AS occupancy,
    CASE WHEN occupancy >= 85 THEN 'red' WHEN occupancy >= 70 THEN 'orange'
        WHEN occupancy >= 50 THEN 'yellow' WHEN occupancy < 50 THEN 'green' END AS band
FROM {{recent_samples}}
WHERE metric_name = 'traffic_occupancy'
GROUP BY exporter, road_id, zone_name, road_type
