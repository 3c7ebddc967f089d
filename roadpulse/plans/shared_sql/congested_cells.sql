-- The roads, zones and quarter hours that hold a congested reading.
SELECT DISTINCT road_id, zone_name, time_bucket(INTERVAL 15 MINUTE, event_ts) AS quarter
FROM {{timed}}
WHERE is_congested AND road_id IS NOT NULL AND zone_name IS NOT NULL
