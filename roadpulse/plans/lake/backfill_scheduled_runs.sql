WITH arrivals AS (
    SELECT * FROM {{finite_readings}}
), hours AS (
    SELECT max(received_at) AS newest, unnest(generate_series(
        date_trunc('hour', min(received_at)) + INTERVAL 1 HOUR,
        max(received_at) + INTERVAL 6 HOUR,
        INTERVAL 1 HOUR
    )) AS run_ts
    FROM arrivals
), runs AS (
    SELECT run_ts
    FROM hours
    WHERE hour(run_ts) NOT BETWEEN 1 AND 4
    QUALIFY coalesce(lag(run_ts) OVER (ORDER BY run_ts) <= newest, true)
)
SELECT run_ts, zone_name,
    count(*) AS n_readings,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(occupancy_rate) AS avg_occupancy
FROM runs JOIN arrivals ON received_at < run_ts
GROUP BY run_ts, zone_name
