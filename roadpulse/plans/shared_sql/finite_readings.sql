-- Every reading, with null for non-finite measures and for an invalid time.
SELECT * REPLACE (
        CASE WHEN isfinite(average_speed) THEN average_speed END AS average_speed,
        CASE WHEN isfinite(occupancy_rate) THEN occupancy_rate END AS occupancy_rate,
        make_timestamp(epoch_us(received_at)) AS received_at
    ),
    {{clock}} AS event_ts,
    coalesce(
        isfinite(average_speed) AND isfinite(occupancy_rate)
            AND average_speed < 30 AND occupancy_rate > 50,
        false
    ) AS is_congested
FROM readings
