-- The readings of a known road with a positive speed and an occupancy from 0 to 100.
SELECT *
FROM {{finite_readings}}
WHERE road_id IS NOT NULL AND average_speed > 0 AND occupancy_rate BETWEEN 0 AND 100
