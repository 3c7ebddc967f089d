WITH sent AS (
    SELECT sensor_id, event_time, count(*) AS in_topic
    FROM {{messages}}
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY sensor_id, event_time
), landed AS (
    SELECT sensor_id, event_time, count(*) AS n
    FROM {{file_readings}}
    GROUP BY sensor_id, event_time
)
SELECT sensor_id, event_time, in_topic, coalesce(n, 0) AS in_raw,
    CASE WHEN in_raw < in_topic THEN 'missing' ELSE 'surplus' END AS verdict
FROM sent LEFT JOIN landed USING (sensor_id, event_time)
WHERE in_raw != in_topic
