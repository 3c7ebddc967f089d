WITH RECURSIVE links AS (
    SELECT DISTINCT sensor_id, road_id
    FROM readings
    WHERE sensor_id IS NOT NULL AND road_id IS NOT NULL
), reached AS (
    SELECT road_id, road_id AS source FROM links
    UNION
    SELECT there.road_id, source
    FROM reached JOIN links AS here USING (road_id) JOIN links AS there USING (sensor_id)
), members AS (
    SELECT road_id, min(source) AS group_id FROM reached GROUP BY road_id
), groups AS (
    SELECT group_id, count(DISTINCT road_id) AS n_roads, count(DISTINCT sensor_id) AS n_sensors
    FROM members JOIN links USING (road_id)
    GROUP BY group_id
)
SELECT road_id, group_id, n_roads, n_sensors FROM members JOIN groups USING (group_id)
