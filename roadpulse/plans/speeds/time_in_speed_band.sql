WITH held AS (
    SELECT road_id, event_ts,
        CASE WHEN average_speed >= 50 THEN 'green' WHEN average_speed >= 30 THEN 'yellow'
            WHEN average_speed < 30 THEN 'red' ELSE 'unknown' END AS band,
        least(
            lead(event_ts, 1, event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts, seq),
            event_ts + INTERVAL 30 MINUTE
        ) AS until
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL
), parts AS (
    SELECT *,
        epoch_us(least(until, event_date + 1)) - epoch_us(greatest(event_ts, event_date)) AS us
    FROM (SELECT *, event_ts::DATE + unnest([0, 1]) AS event_date FROM held)
)
SELECT road_id, event_date, band,
    sum(us) / 1e6 AS held_seconds,
    sum(us) / sum(sum(us)) OVER (PARTITION BY road_id, event_date) AS time_share
FROM parts
WHERE us > 0
GROUP BY road_id, event_date, band
