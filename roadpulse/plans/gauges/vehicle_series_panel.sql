SELECT exporter, road_id, zone_name, road_type, sample_ts, sample_value AS vehicles,
    CASE WHEN vehicles >= 80 THEN 'red' WHEN vehicles >= 50 THEN 'yellow'
        WHEN vehicles < 50 THEN 'green' END AS band,
    concat(zone_name, ' - ', road_id) AS legend,
    avg(vehicles) OVER series AS series_mean,
    max(vehicles) OVER series AS series_max
FROM {{recent_samples}}
WHERE metric_name = 'traffic_vehicles'
WINDOW series AS (PARTITION BY exporter, road_id, zone_name, road_type)
