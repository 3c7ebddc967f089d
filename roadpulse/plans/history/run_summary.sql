SELECT count(*) AS n_readings,
    count(DISTINCT [zone_name]) AS zones,
    avg(average_speed) AS avg_speed,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(is_congested::INT) AS congestion_rate
FROM {{finite_readings}}
