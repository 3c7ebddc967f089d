SELECT (SELECT count(*) FROM raw_files) AS n_files,
    (SELECT count(*) FROM {{file_elements}} WHERE rejected) AS rejected,
    count(*) AS n_readings,
    count(DISTINCT [zone_name]) AS zones,
    avg(average_speed) AS avg_speed,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    count(*) FILTER (average_speed < 30 AND occupancy_rate > 50) / nullif(count(*), 0)
        AS congestion_rate,
    CASE WHEN count(*) > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS run_status
FROM {{file_readings}}
