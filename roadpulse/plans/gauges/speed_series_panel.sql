SELECT exporter, road_id, zone_name, road_type, sample_ts, sample_value AS speed,
    CASE WHEN speed >= 50 THEN 'green' WHEN speed >= 30 THEN 'yellow' WHEN speed < 30 THEN 'red' END
        AS band,
    concat(road_id, ' (', road_type, ')') AS legend,
    avg(speed) OVER series AS series_mean,
    min(speed) OVER series AS series_min
FROM {{recent_samples}}
WHERE metric_name = 'traffic_speed'
WINDOW series AS (PARTITION BY exporter, road_id, zone_name, road_type)
