WITH hours AS (
    SELECT zone_name,
        date_trunc('hour', event_ts) AS hour_ts, sum(vehicle_count)::BIGINT AS vehicles
    FROM {{timed}}
    GROUP BY zone_name, hour_ts
)
SELECT now.*, day.vehicles AS day_before, week.vehicles AS week_before,
    now.vehicles / nullif(day.vehicles, 0) AS day_ratio,
    now.vehicles / nullif(week.vehicles, 0) AS week_ratio
FROM hours AS now
LEFT JOIN hours AS day
    ON day.zone_name IS NOT DISTINCT FROM now.zone_name
        AND day.hour_ts = now.hour_ts - INTERVAL 1 DAY
LEFT JOIN hours AS week
    ON week.zone_name IS NOT DISTINCT FROM now.zone_name
        AND week.hour_ts = now.hour_ts - INTERVAL 7 DAY
