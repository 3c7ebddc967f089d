-- Each holder's latest reading, with its first road type and the sensor exported in its place.
WITH holders AS (
    SELECT *,
        first_value(road_type) OVER life AS kept_type,
        first_value(event_ts) OVER life AS first_ts,
        first_value(seq) OVER life AS first_seq
    FROM {{timed_once}}
    WINDOW life AS (PARTITION BY sensor_id, road_id, zone_name ORDER BY event_ts, seq)
    QUALIFY lead(seq) OVER life IS NULL
)
SELECT *,
    first_value(sensor_id) OVER claims AS exported_sensor_id,
    row_number() OVER claims > 1 AS is_hidden
FROM holders
WINDOW claims AS (PARTITION BY road_id, zone_name, kept_type ORDER BY first_ts, first_seq)
