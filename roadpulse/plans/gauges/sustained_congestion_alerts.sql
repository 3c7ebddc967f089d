WITH marked AS (
    SELECT *,
        NOT lag(congested) OVER series
            OR sample_ts > lag(sample_ts) OVER series + INTERVAL 10 SECOND
            AS opens
    FROM {{instants}}
    WINDOW series AS (PARTITION BY exporter, road_id, zone_name, road_type ORDER BY sample_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER series AS run
    FROM marked
    WHERE congested
    WINDOW series AS (PARTITION BY exporter, road_id, zone_name, road_type ORDER BY sample_ts)
), runs AS (
    SELECT *,
        min(sample_ts) OVER (
            PARTITION BY exporter, road_id, zone_name, road_type, run
        ) AS started_at
    FROM numbered
)
SELECT exporter, road_id, zone_name, road_type, started_at,
    min(sample_ts) FILTER (sample_ts >= started_at + INTERVAL 1 MINUTE) AS fired_at,
    max(sample_ts) AS last_at,
    count(*) AS n_instants,
    min(speed) AS min_speed
FROM runs
GROUP BY exporter, road_id, zone_name, road_type, started_at
HAVING fired_at IS NOT NULL
