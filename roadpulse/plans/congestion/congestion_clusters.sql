WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY quarter, road_id, zone_name) AS cell
    FROM {{congested_cells}}
), touching AS (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, quarter + to_minutes(unnest([-15, 0, 15])) AS near FROM cells) AS a
    JOIN cells AS b ON b.quarter = a.near
    WHERE a.road_id = b.road_id OR a.zone_name = b.zone_name
), reached AS (
    SELECT cell, cell AS source FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT other, source FROM reached JOIN touching USING (cell)
)
SELECT min(quarter) AS started_at,
    arg_min(road_id, cell) AS first_road,
    arg_min(zone_name, cell) AS first_zone,
    max(quarter) + INTERVAL 15 MINUTE AS ended_at,
    count(*) AS n_cells,
    count(DISTINCT road_id) AS n_roads,
    count(DISTINCT zone_name) AS n_zones
FROM cells JOIN (SELECT cell, min(source) AS cluster FROM reached GROUP BY cell) USING (cell)
GROUP BY cluster
