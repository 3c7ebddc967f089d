-- Vehicles per zone and mean speed per road type at every scrape.
SELECT sample_ts, 'zone_vehicles' AS kpi, zone_name AS group_label, sum(vehicles) AS kpi_value
FROM {{instants}}
WHERE vehicles IS NOT NULL
GROUP BY sample_ts, zone_name
UNION ALL
SELECT sample_ts, 'road_type_speed', road_type, avg(speed)
FROM {{instants}}
WHERE speed IS NOT NULL
GROUP BY sample_ts, road_type
