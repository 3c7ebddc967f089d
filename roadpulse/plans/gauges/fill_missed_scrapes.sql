WITH sources AS (
    SELECT * EXCLUDE (sample_ts), sample_ts AS source_ts,
        least(lead(sample_ts) OVER gauge, sample_ts + INTERVAL 5 MINUTE) AS until
    FROM {{samples}}
    WINDOW gauge AS (
        PARTITION BY exporter, road_id, zone_name, road_type, metric_name ORDER BY sample_ts
    )
)
SELECT exporter, road_id, zone_name, road_type, metric_name, sample_ts, source_ts, sample_value
FROM sources
JOIN (SELECT DISTINCT sample_ts FROM {{samples}}) ON source_ts <= sample_ts AND sample_ts < until
