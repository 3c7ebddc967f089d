SELECT event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour,
    count(*) AS n_readings,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    min(seq) AS min_seq,
    max(seq) AS max_seq
FROM {{finite_readings}}
GROUP BY event_date, event_hour
