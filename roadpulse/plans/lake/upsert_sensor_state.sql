WITH loads AS (
    SELECT *, received_at < max(received_at) OVER ()::DATE AS is_earlier FROM {{finite_readings}}
)
SELECT sensor_id, seq, event_ts, road_id, zone_name, road_type,
    vehicle_count, average_speed, occupancy_rate,
    CASE
        WHEN is_earlier THEN 'unchanged'
        WHEN bool_or(is_earlier) OVER (PARTITION BY sensor_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM loads
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, seq DESC) = 1
