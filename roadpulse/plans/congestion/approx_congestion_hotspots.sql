SELECT road_id, count(*) AS congested_estimate, sum(count(*)) OVER ()::BIGINT AS all_congested
FROM {{finite_readings}}
WHERE is_congested AND road_id IS NOT NULL
GROUP BY road_id
QUALIFY congested_estimate * 200 >= all_congested
