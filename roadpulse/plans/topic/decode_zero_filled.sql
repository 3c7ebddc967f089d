SELECT zone_name,
    count(*) AS n_readings,
    count(*) FILTER (vehicle_count IS NULL OR average_speed IS NULL OR occupancy_rate IS NULL)
        AS n_filled,
    avg(average_speed) AS avg_speed,
    avg(coalesce(average_speed, 0)) AS avg_speed_filled,
    count(*) FILTER (average_speed < 30 AND occupancy_rate > 50) AS congested,
    count(*) FILTER (coalesce(average_speed, 0) < 30 AND coalesce(occupancy_rate, 0) > 50)
        AS congested_filled
FROM {{messages}}
WHERE NOT rejected
GROUP BY zone_name
