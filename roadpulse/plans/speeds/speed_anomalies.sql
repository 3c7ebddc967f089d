WITH speeds AS (
    SELECT *, (road_id, hour(event_ts), isodow(event_ts) > 5) AS peers
    FROM {{timed_once}}
    WHERE road_id IS NOT NULL AND average_speed IS NOT NULL
), norms AS (
    SELECT peers, list(average_speed ORDER BY average_speed)[(count(*) + 1) // 2] AS usual_speed
    FROM speeds
    GROUP BY peers
    HAVING count(*) >= 10
), spreads AS (
    SELECT peers, usual_speed,
        list_sort(list(abs(average_speed - usual_speed)))[(count(*) + 1) // 2] AS spread
    FROM speeds JOIN norms USING (peers)
    GROUP BY peers, usual_speed
)
SELECT seq, road_id, event_ts, average_speed, usual_speed, spread,
    0.6745 * (average_speed - usual_speed) / spread AS score
FROM speeds JOIN spreads USING (peers)
WHERE spread > 0 AND abs(score) > 3.5
