WITH RECURSIVE reports AS (
    SELECT report_id, road_id,
        make_timestamp(epoch_us(opened_at)) AS opened_at,
        make_timestamp(epoch_us(closed_at)) AS closed_at
    FROM incident_reports
    WHERE road_id IS NOT NULL AND opened_at < closed_at
), speeds AS MATERIALIZED (
    SELECT * FROM {{timed_once}} WHERE average_speed IS NOT NULL
), queued AS MATERIALIZED (
    SELECT DISTINCT report_id, speeds.road_id AS from_road
    FROM reports JOIN speeds ON opened_at <= event_ts AND event_ts < closed_at
    WHERE is_congested
), reached AS (
    SELECT report_id, road_id AS to_road FROM reports
    UNION
    SELECT report_id, from_road
    FROM reached JOIN road_links USING (to_road) JOIN queued USING (report_id, from_road)
)
SELECT report_id, road_id,
    avg(average_speed) FILTER (opened_at - INTERVAL 1 HOUR <= event_ts AND event_ts < opened_at)
        AS speed_before,
    avg(average_speed) FILTER (opened_at <= event_ts AND event_ts < closed_at) AS speed_during,
    (SELECT count(*) - 1 FROM reached WHERE reached.report_id = reports.report_id) AS roads_reached,
    min(event_ts) FILTER (event_ts >= closed_at AND average_speed >= 30) AS recovered_at
FROM reports LEFT JOIN speeds USING (road_id)
GROUP BY report_id, road_id
