WITH marked AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY road_id ORDER BY event_ts) + INTERVAL 15 MINUTE
            AS opens
    FROM {{timed}}
    WHERE is_congested
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY road_id ORDER BY event_ts) AS session_no
    FROM marked
)
SELECT road_id,
    min(event_ts) AS started_at,
    max(event_ts) AS last_at,
    count(*) AS n_readings,
    min(average_speed) AS min_speed
FROM numbered
GROUP BY road_id, session_no
