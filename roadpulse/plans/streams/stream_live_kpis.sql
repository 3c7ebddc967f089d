SELECT * RENAME (panel AS kpi) FROM {{aggregate_panels}}
UNION ALL
SELECT 'zone_share', NULL, zone_name, NULL,
    100 * sum(vehicle_count) / nullif(sum(sum(vehicle_count)) OVER (), 0)
FROM {{snapshot}}
GROUP BY zone_name
