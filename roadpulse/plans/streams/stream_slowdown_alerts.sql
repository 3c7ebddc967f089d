WITH usual AS (
    SELECT road_id, hour(event_ts) AS hour_of_day,
        list(average_speed ORDER BY average_speed)[(count(*) + 1) // 2] AS usual_speed
    FROM {{timed}}
    WHERE average_speed IS NOT NULL
    GROUP BY road_id, hour_of_day
)
SELECT exporter, road_id, zone_name, road_type, sample_ts, speed, usual_speed
FROM {{instants}} JOIN usual USING (road_id)
WHERE hour_of_day = hour(sample_ts) AND speed < usual_speed / 2
