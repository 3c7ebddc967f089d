WITH quarters AS (
    SELECT road_id, event_ts::DATE AS event_date,
        time_bucket(INTERVAL 15 MINUTE, event_ts) AS quarter, sum(vehicle_count) AS vehicles
    FROM {{timed}}
    WHERE road_id IS NOT NULL AND vehicle_count > 0
    GROUP BY road_id, event_date, quarter
), days AS (
    SELECT road_id, event_date, sum(vehicles)::BIGINT AS day_vehicles
    FROM quarters
    GROUP BY road_id, event_date
), candidates AS (
    SELECT *, event_date + to_minutes(15 * unnest(range(93))) AS peak_start FROM days
)
SELECT road_id, event_date, day_vehicles, peak_start,
    sum(vehicles)::BIGINT AS peak_vehicles,
    sum(vehicles) / (4 * max(vehicles)) AS peak_hour_factor
FROM candidates JOIN quarters USING (road_id, event_date)
WHERE quarter >= peak_start AND quarter < peak_start + INTERVAL 1 HOUR
GROUP BY road_id, event_date, day_vehicles, peak_start
QUALIFY row_number() OVER (
    PARTITION BY road_id, event_date ORDER BY peak_vehicles DESC, peak_start
) = 1
