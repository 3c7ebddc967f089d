SELECT road_id, avg(average_speed) AS avg_speed, count(road_id) AS event_count
FROM {{file_readings}}
GROUP BY road_id
