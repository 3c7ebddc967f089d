SELECT export_no, zone_name,
    sum(vehicle_count)::BIGINT AS total_vehicles,
    avg(occupancy_rate) AS avg_occupancy
FROM (SELECT *, unnest([1, 2]) AS export_no FROM {{file_readings}})
WHERE export_no = 2
    OR written_at < (SELECT make_timestamp(max(epoch_us(written_at)))::DATE FROM raw_files)
GROUP BY export_no, zone_name
