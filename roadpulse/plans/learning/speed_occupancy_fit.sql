SELECT road_id,
    count(*) AS n_readings,
    regr_intercept(average_speed, occupancy_rate) AS free_speed,
    regr_slope(average_speed, occupancy_rate) AS slope,
    CASE WHEN count(DISTINCT average_speed) > 1 THEN corr(average_speed, occupancy_rate) ** 2 END
        AS r_squared
FROM {{plausible_readings}}
GROUP BY road_id
HAVING count(*) >= 10 AND count(DISTINCT occupancy_rate) > 1
