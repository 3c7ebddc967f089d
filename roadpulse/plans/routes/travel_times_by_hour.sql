WITH RECURSIVE moving AS MATERIALIZED (
    SELECT road_id, hour(event_ts)::INT AS hour_of_day, average_speed
    FROM {{timed}}
    WHERE road_id IS NOT NULL AND average_speed > 0
), hours AS (
    SELECT hour_of_day, avg(average_speed) AS usual FROM moving GROUP BY hour_of_day
), measured AS (
    SELECT road_id AS from_road, hour_of_day, avg(average_speed) AS speed FROM moving GROUP BY ALL
), legs AS MATERIALIZED (
    SELECT hour_of_day, from_road, to_road, 3.6::DOUBLE * length_m / coalesce(speed, usual) AS seconds
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM road_links)
    JOIN hours USING (hour_of_day)
    LEFT JOIN measured USING (from_road, hour_of_day)
    WHERE from_road IS NOT NULL AND to_road IS NOT NULL AND length_m > 0
), trips AS (
    SELECT DISTINCT unnest([from_road, to_road]) AS road_id, hour_of_day FROM legs
), fastest (road_id, hour_of_day, travel_seconds) USING KEY (road_id, hour_of_day) AS (
    SELECT *, 0::DOUBLE
    FROM trips
    WHERE road_id = (SELECT road_id FROM moving GROUP BY ALL ORDER BY count(*) DESC, road_id LIMIT 1)
    UNION
    SELECT from_road, legs.hour_of_day, min(ahead.travel_seconds + seconds) AS offer
    FROM fastest AS ahead
    JOIN legs ON to_road = ahead.road_id AND legs.hour_of_day = ahead.hour_of_day
    LEFT JOIN recurring.fastest AS known
        ON known.road_id = from_road AND known.hour_of_day = legs.hour_of_day
    GROUP BY from_road, legs.hour_of_day
    HAVING offer < coalesce(min(known.travel_seconds), 'infinity')
)
SELECT * FROM trips LEFT JOIN fastest USING (road_id, hour_of_day)
