WITH RECURSIVE cells AS MATERIALIZED (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, event_ts) AS quarter, road_id
    FROM {{timed}}
    WHERE is_congested AND road_id IS NOT NULL
), reaches AS (
    SELECT quarter, road_id AS behind, road_id AS ahead FROM cells
    UNION
    SELECT reaches.quarter, behind, to_road
    FROM reaches
    JOIN road_links ON from_road = ahead
    JOIN cells ON cells.quarter = reaches.quarter AND cells.road_id = to_road
), held_up AS (
    SELECT quarter, behind AS ahead
    FROM (SELECT * FROM reaches EXCEPT SELECT quarter, ahead, behind FROM reaches)
), heads AS (
    SELECT quarter, ahead AS road_id, count(*) AS queue
    FROM reaches ANTI JOIN held_up USING (quarter, ahead)
    GROUP BY quarter, ahead
)
SELECT road_id,
    row_number() OVER (ORDER BY sum(queue) DESC, road_id) AS place,
    count(*) AS head_quarters,
    sum(queue)::BIGINT AS queue_total,
    max(queue) AS max_queue
FROM heads
GROUP BY road_id
