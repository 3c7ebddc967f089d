SELECT *,
    CASE WHEN congested >= 3 THEN 'Critique' WHEN congested >= 1 THEN 'Modéré' ELSE 'Fluide' END
        AS status_text,
    CASE WHEN congested >= 3 THEN 'red' WHEN congested >= 1 THEN 'orange' ELSE 'green' END AS band
FROM (
    SELECT sample_ts, count(*) FILTER (congested) AS congested FROM {{instants}} GROUP BY sample_ts
)
