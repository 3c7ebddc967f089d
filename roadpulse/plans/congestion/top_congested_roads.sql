WITH days AS (
    SELECT event_ts::DATE AS event_date, road_id,
        count(*) AS n_readings,
        count(*) FILTER (is_congested) AS congested,
        congested / n_readings AS congestion_rate
    FROM {{timed}}
    WHERE road_id IS NOT NULL
    GROUP BY event_date, road_id
)
SELECT event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY congestion_rate DESC, congested DESC, road_id
    )::INT AS place,
    road_id, n_readings, congested, congestion_rate
FROM days
WHERE congested > 0
QUALIFY place <= 5
