SELECT road_id, isodow(event_ts) > 5 AS is_weekend, hour(event_ts)::INT AS hour_of_day,
    count(*) AS n_readings,
    count(DISTINCT event_ts::DATE) AS n_days,
    avg(vehicle_count) AS avg_vehicles,
    avg(average_speed) AS avg_speed,
    avg(is_congested::INT) AS congestion_rate
FROM {{timed}}
GROUP BY road_id, is_weekend, hour_of_day
