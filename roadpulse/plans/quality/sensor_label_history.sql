WITH marked AS (
    SELECT *,
        [road_id, zone_name, road_type] IS DISTINCT FROM lag([road_id, zone_name, road_type]) OVER (
            PARTITION BY sensor_id ORDER BY event_ts, seq
        ) AS opens
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_ts, seq) AS version_no
    FROM marked
)
SELECT sensor_id, version_no, road_id, zone_name, road_type,
    min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY sensor_id ORDER BY version_no) AS valid_to,
    count(*) AS n_readings
FROM numbered
GROUP BY sensor_id, version_no, road_id, zone_name, road_type
