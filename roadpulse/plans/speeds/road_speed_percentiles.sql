WITH roads AS (
    SELECT road_id, count(*) AS n_speeds, list(average_speed ORDER BY average_speed) AS speeds
    FROM {{finite_readings}}
    WHERE average_speed > 0
    GROUP BY road_id
)
SELECT road_id, n_speeds,
    speeds[(n_speeds * 5 + 99) // 100] AS p05,
    speeds[(n_speeds * 50 + 99) // 100] AS p50,
    speeds[(n_speeds * 85 + 99) // 100] AS p85,
    p85 / p05 AS planning_time_index
FROM roads
