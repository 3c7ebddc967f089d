SELECT unnest(['vehicles', 'speed', 'occupancy']) AS panel, road_id, zone_name, road_type,
    unnest([vehicle_count, average_speed, occupancy_rate]) AS kpi_value
FROM {{snapshot}}
UNION ALL
SELECT * FROM {{aggregate_panels}}
