WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY measure_id) - 1) // 10 AS batch_no
    FROM {{measurements}}
)
SELECT sensor_id, batch_no,
    count(*)::INT AS n_readings,
    count(*) = 10 AS is_full,
    '[' || string_agg(payload, ',' ORDER BY measure_id) || ']' AS file_text
FROM batched
GROUP BY sensor_id, batch_no
