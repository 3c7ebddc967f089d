SELECT zone_name,
    count(*) AS n_readings,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(occupancy_pct) AS avg_occupancy
FROM sensor_measures
GROUP BY zone_name
