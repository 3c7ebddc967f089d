WITH sides AS (
    SELECT road_id, bound, occupancy_rate <= bound AS is_free,
        count(*) AS n, avg(average_speed) AS speed, var_pop(average_speed) * count(*) AS error
    FROM (SELECT *, unnest(range(1, 100)) AS bound FROM {{plausible_readings}})
    GROUP BY road_id, bound, is_free
    HAVING count(*) >= 5
), best AS (
    SELECT road_id, sum(n)::BIGINT AS n_readings, bound::INT AS occupancy_bound,
        max(speed) FILTER (is_free) AS free_speed,
        max(speed) FILTER (NOT is_free) AS busy_speed
    FROM sides
    GROUP BY road_id, bound
    HAVING count(*) = 2
    QUALIFY sum(error) <= min(sum(error)) OVER (PARTITION BY road_id) + 0.000001 * n_readings
)
SELECT * FROM best QUALIFY occupancy_bound = min(occupancy_bound) OVER (PARTITION BY road_id)
