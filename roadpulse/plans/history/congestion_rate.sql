WITH ways AS (
    SELECT is_congested,
        unnest(['zone', 'road', 'road_type']) AS grouped_by,
        unnest([zone_name, road_id, road_type]) AS group_label
    FROM {{finite_readings}}
)
SELECT grouped_by, group_label,
    count(*) AS n_readings,
    count(*) FILTER (is_congested) AS congested,
    congested / n_readings AS congestion_rate
FROM ways
GROUP BY grouped_by, group_label
