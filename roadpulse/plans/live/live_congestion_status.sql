SELECT CASE grouping(zone_name) WHEN 0 THEN 'zone' ELSE 'network' END AS coverage, zone_name,
    count(*) AS n_series,
    count(*) FILTER (is_congested) AS congested,
    CASE WHEN congested >= 3 THEN 'Critique' WHEN congested >= 1 THEN 'Modéré' ELSE 'Fluide' END
        AS status_text,
    CASE WHEN congested >= 3 THEN 'red' WHEN congested >= 1 THEN 'orange' ELSE 'green' END AS band
FROM {{snapshot}}
GROUP BY ROLLUP (zone_name)
