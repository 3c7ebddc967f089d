-- The five series with the most vehicles now.
SELECT *,
    row_number() OVER (ORDER BY vehicle_count DESC, road_id, zone_name, road_type)::INT AS place
FROM {{snapshot}}
WHERE vehicle_count IS NOT NULL
QUALIFY place <= 5
