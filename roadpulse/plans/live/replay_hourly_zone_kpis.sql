WITH held AS (
    SELECT * FROM {{held}}
), ticks AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(event_ts)), max(event_ts), INTERVAL 1 HOUR
    )) AS sample_ts
    FROM held
)
SELECT sample_ts, zone_name,
    count(*) AS n_series,
    sum(vehicle_count)::BIGINT AS vehicles,
    avg(average_speed) AS avg_speed,
    count(*) FILTER (is_congested) AS congested
FROM held JOIN ticks ON epoch_us(sample_ts) BETWEEN from_us AND until_us
GROUP BY sample_ts, zone_name
