WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY zone_name, road_id) AS slots FROM {{congested_cells}}
)
SELECT zone_name, a.road_id AS road_a, b.road_id AS road_b, a.slots AS slots_a, b.slots AS slots_b,
    count(*) AS shared_slots,
    shared_slots / (slots_a + slots_b - shared_slots) AS similarity
FROM cells AS a JOIN cells AS b USING (zone_name, quarter)
WHERE a.road_id < b.road_id
GROUP BY zone_name, road_a, road_b, slots_a, slots_b
HAVING count(*) >= 3
