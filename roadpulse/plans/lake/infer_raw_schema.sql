WITH fields AS (
    SELECT field.key AS field_name,
        CASE
            WHEN field.type = 'NULL' THEN NULL
            WHEN field.type IN ('BIGINT', 'UBIGINT') AND try_cast(field.value AS BIGINT) IS NOT NULL
                THEN 'bigint'
            WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN field.type = 'OBJECT' THEN 'struct'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type)
        END AS kind
    FROM (SELECT payload FROM {{file_elements}} WHERE json_type(payload) = 'OBJECT'),
        json_each(payload) AS field
)
SELECT field_name,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS field_type,
    count(*) AS n_present,
    count(*) FILTER (kind IS NULL) AS n_null
FROM fields
GROUP BY field_name
