WITH batched AS (
    SELECT *,
        (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 10 AS batch_no
    FROM {{messages}}
    WHERE NOT rejected
)
SELECT partition_id, batch_no,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    format(
        'traffic_{}_{}-{}.json',
        strftime(arg_max(appended_at, msg_offset), '%Y%m%d_%H%M%S'), partition_id, batch_no
    ) AS batch_name
FROM batched
GROUP BY partition_id, batch_no
HAVING count(*) = 10
