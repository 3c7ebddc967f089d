-- The reading that each series holds at each two-second tick of the last five minutes.
WITH held AS (
    SELECT * FROM {{held}}
), ticks AS (
    SELECT 2000000 * unnest(generate_series(
        ceil((max(from_us) - 300000000) / 2000000)::BIGINT, floor(max(from_us) / 2000000)::BIGINT
    )) AS tick_us
    FROM held
)
SELECT road_id, zone_name, road_type, make_timestamp(tick_us) AS sample_ts, seq,
    vehicle_count, average_speed, occupancy_rate
FROM held JOIN ticks ON tick_us BETWEEN from_us AND until_us
