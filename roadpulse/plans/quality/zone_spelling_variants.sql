SELECT zone_name,
    count(*) AS n_readings,
    first_value(zone_name) OVER (same_name ORDER BY count(*) DESC, zone_name) AS canonical_zone,
    (sum(sum(vehicle_count)) OVER same_name)::BIGINT AS merged_vehicles
FROM readings
WHERE zone_name IS NOT NULL
GROUP BY zone_name
WINDOW same_name AS (PARTITION BY lower(nfc_normalize(trim(zone_name, ' '))))
