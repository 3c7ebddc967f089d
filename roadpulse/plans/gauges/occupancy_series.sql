SELECT exporter, road_id, zone_name, road_type, sample_ts, sample_value AS occupancy,
    CASE WHEN occupancy >= 85 THEN 'red' WHEN occupancy >= 70 THEN 'orange'
        WHEN occupancy >= 50 THEN 'yellow' WHEN occupancy < 50 THEN 'green' END AS band,
    coalesce(zone_name, '') AS legend,
    avg(occupancy) OVER series AS series_mean,
    max(occupancy) OVER series AS series_max
FROM {{samples}}
WHERE metric_name = 'traffic_occupancy'
WINDOW series AS (PARTITION BY exporter, road_id, zone_name, road_type)
