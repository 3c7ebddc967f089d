SELECT measure_id, sensor_id AS msg_key, payload FROM {{measurements}}
