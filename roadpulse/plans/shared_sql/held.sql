-- Each reading with the epoch microseconds from and until which its series holds it, both included.
SELECT *,
    epoch_us(event_ts) AS from_us,
    coalesce(epoch_us(lead(event_ts) OVER series) - 1, epoch_us(max(event_ts) OVER ())) AS until_us
FROM {{timed_once}}
WINDOW series AS (PARTITION BY road_id, zone_name, road_type ORDER BY event_ts, seq)
