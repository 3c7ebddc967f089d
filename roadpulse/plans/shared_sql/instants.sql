-- Each series' three gauges side by side, for every instant at which it has any sample.
SELECT exporter, road_id, zone_name, road_type, sample_ts,
    max(sample_value) FILTER (metric_name = 'traffic_speed') AS speed,
    max(sample_value) FILTER (metric_name = 'traffic_occupancy') AS occupancy,
    max(sample_value) FILTER (metric_name = 'traffic_vehicles') AS vehicles,
    count(*) FILTER (metric_name IN ('traffic_speed', 'traffic_occupancy', 'traffic_vehicles'))::INT
        AS n_metrics,
    coalesce(speed < 30 AND occupancy > 50, false) AS congested
FROM {{samples}}
GROUP BY exporter, road_id, zone_name, road_type, sample_ts
