SELECT grouping(event_date) = 0 AS by_date,
    grouping(zone_name) = 0 AS by_zone,
    grouping(road_type) = 0 AS by_type,
    event_date, zone_name, road_type,
    count(*) AS n_readings,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(average_speed) AS avg_speed,
    sum(average_speed * vehicle_count) FILTER (vehicle_count > 0)
        / sum(vehicle_count) FILTER (vehicle_count > 0 AND average_speed IS NOT NULL)
            AS weighted_speed,
    avg(occupancy_rate) AS avg_occupancy,
    avg(is_congested::INT) AS congestion_rate
FROM (SELECT *, event_ts::DATE AS event_date FROM {{timed}})
GROUP BY CUBE (event_date, zone_name, road_type)
HAVING count(*) > 0
