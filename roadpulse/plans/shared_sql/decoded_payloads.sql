-- The rows of the enclosing query's `payloads`, each with the reading that its payload holds.
WITH documents AS (
    SELECT *, try_cast(payload AS JSON) AS document FROM payloads
), screened AS (
    SELECT * REPLACE (
        CASE WHEN json_type(document) = 'OBJECT'
            AND (
                coalesce(json_type(document, '$.vehicleCount'), 'NULL') = 'NULL'
                OR json_type(document, '$.vehicleCount') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(document ->> 'vehicleCount' AS INT) IS NOT NULL
            )
            AND (
                coalesce(document ->> 'averageSpeed', 'NaN') = 'NaN'
                OR json_type(document, '$.averageSpeed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            )
            AND (
                coalesce(document ->> 'occupancyRate', 'NaN') = 'NaN'
                OR json_type(document, '$.occupancyRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            )
        THEN document END AS document
    )
    FROM documents
)
SELECT * EXCLUDE (document),
    document IS NULL AS rejected,
    document ->> 'sensorId' AS sensor_id,
    document ->> 'roadId' AS road_id,
    document ->> 'roadType' AS road_type,
    document ->> 'zone' AS zone_name,
    (document ->> 'vehicleCount')::INT AS vehicle_count,
    nullif(document ->> 'averageSpeed', 'NaN')::DOUBLE AS average_speed,
    nullif(document ->> 'occupancyRate', 'NaN')::DOUBLE AS occupancy_rate,
    document ->> 'eventTime' AS event_time
FROM screened
