SELECT zone_name,
    sum(vehicle_count)::BIGINT AS vehicles,
    100 * vehicles / nullif(sum(vehicles) OVER (), 0) AS share_pct
FROM {{snapshot}}
GROUP BY zone_name
