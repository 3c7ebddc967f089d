WITH loads AS (
    SELECT *, event_ts::DATE AS event_date, received_at >= max(received_at) OVER ()::DATE AS is_new
    FROM {{finite_readings}}
)
SELECT event_date, zone_name,
    count(*) AS n_readings,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(occupancy_rate) AS avg_occupancy,
    bool_or(bool_or(is_new)) OVER (PARTITION BY event_date) AS rewritten
FROM loads
WHERE event_ts IS NOT NULL
GROUP BY event_date, zone_name
