-- The latest reading of each series.
SELECT *
FROM {{timed}}
QUALIFY row_number() OVER (
    PARTITION BY road_id, zone_name, road_type ORDER BY event_ts DESC, seq DESC
) = 1
