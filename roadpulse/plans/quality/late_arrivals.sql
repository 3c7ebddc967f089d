WITH arrivals AS (
    SELECT sensor_id, epoch_us(received_at) - epoch_us(event_ts) AS delay_us,
        event_ts < max(event_ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS is_out_of_order
    FROM {{timed_once}}
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id,
    count(*) AS n_readings,
    count(*) FILTER (is_out_of_order) AS out_of_order,
    count(*) FILTER (delay_us < 0) AS clock_ahead,
    list(delay_us ORDER BY delay_us)[(count(*) * 99 + 99) // 100] AS p99_delay_us,
    max(delay_us) AS max_delay_us
FROM arrivals
GROUP BY sensor_id
