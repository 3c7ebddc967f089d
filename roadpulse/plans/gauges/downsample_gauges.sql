SELECT exporter, road_id, zone_name, road_type, metric_name,
    date_trunc('minute', sample_ts) AS minute_ts,
    count(sample_value) AS n_values,
    min(sample_value) AS min_value,
    max(sample_value) AS max_value,
    avg(sample_value) AS mean_value,
    arg_max(sample_value, sample_ts) FILTER (sample_value IS NOT NULL) AS latest_value
FROM {{samples}}
GROUP BY ALL
