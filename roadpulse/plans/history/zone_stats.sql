SELECT zone_name, sum(vehicle_count)::BIGINT AS total_vehicles, avg(occupancy_rate) AS avg_occupancy
FROM {{finite_readings}}
GROUP BY zone_name
