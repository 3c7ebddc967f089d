SELECT kpi, group_label, sample_ts, kpi_value
FROM (
    SELECT * FROM {{kpis_over_time}}
    UNION ALL
    SELECT sample_ts, 'congested', NULL, count(*) FILTER (congested)
    FROM {{instants}}
    GROUP BY sample_ts
)
WHERE sample_ts IN (SELECT sample_ts FROM {{recent_samples}})
QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY kpi, group_label)
