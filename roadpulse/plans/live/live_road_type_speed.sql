SELECT road_type, avg(average_speed) AS avg_speed FROM {{snapshot}} GROUP BY road_type
