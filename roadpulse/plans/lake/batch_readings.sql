-- Leaves out `location`, since Spark chooses the names of the files.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS number
    FROM {{messages}}
    WHERE NOT rejected
)
SELECT
    format(
        'traffic_{}_{}-{}.json',
        strftime(arg_max(appended_at, number) OVER batch, '%Y%m%d_%H%M%S'),
        partition_id,
        number // 10
    ) AS batch_name,
    (number % 10)::INT AS element_no,
    sensor_id, road_id, road_type, zone_name,
    vehicle_count, average_speed, occupancy_rate, event_time
FROM numbered
WINDOW batch AS (PARTITION BY partition_id, number // 10)
QUALIFY count(*) OVER batch = 10
