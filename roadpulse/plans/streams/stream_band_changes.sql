WITH accepted AS (
    SELECT seq, sensor_id, event_ts,
        CASE WHEN average_speed >= 50 THEN 'green' WHEN average_speed >= 30 THEN 'yellow'
            ELSE 'red' END AS band
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL AND average_speed IS NOT NULL
    QUALIFY (event_ts > max(event_ts) OVER (
        PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT false
)
SELECT seq, sensor_id, event_ts,
    lag(band) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_band, band
FROM accepted
QUALIFY band IS DISTINCT FROM previous_band
