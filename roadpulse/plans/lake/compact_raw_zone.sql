WITH dated AS (
    SELECT *, {{clock}}::DATE AS event_date,
        row_number() OVER (
            PARTITION BY sensor_id, road_id, road_type, zone_name,
                vehicle_count, average_speed, occupancy_rate, event_time
        ) = 1 AS is_kept
    FROM {{file_readings}}
)
SELECT event_date,
    count(DISTINCT file_name) AS source_files,
    count(*) AS n_read,
    count(*) FILTER (is_kept) AS n_kept,
    sum(vehicle_count) FILTER (is_kept)::BIGINT AS total_vehicles
FROM dated
GROUP BY event_date
