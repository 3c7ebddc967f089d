WITH outcomes AS (
    SELECT exporter, road_id, zone_name, road_type, sample_ts,
        unnest(['slow', 'crowded', 'congested', 'saturated', 'heavy']) AS rule_name,
        unnest([speed < 30, occupancy > 50, congested, occupancy >= 85, vehicles >= 80]) AS passes
    FROM {{instants}}
    WHERE sample_ts IN (SELECT sample_ts FROM {{recent_samples}})
), counters AS (
    SELECT rule_name, sample_ts, count(*) FILTER (passes) AS n FROM outcomes GROUP BY ALL
), series AS (
    SELECT DISTINCT rule_name, exporter, road_id, zone_name, road_type FROM outcomes WHERE passes
)
SELECT rule_name,
    max(sample_ts) AS last_at,
    coalesce(arg_max(n, sample_ts), 0) AS last_count,
    first(sample_ts ORDER BY n DESC, sample_ts) AS peak_at,
    coalesce(max(n), 0) AS peak_count,
    (SELECT count(*) FROM series WHERE series.rule_name = rules.rule_name) AS n_series
FROM (VALUES ('slow'), ('crowded'), ('congested'), ('saturated'), ('heavy')) AS rules (rule_name)
LEFT JOIN counters USING (rule_name)
GROUP BY rule_name
