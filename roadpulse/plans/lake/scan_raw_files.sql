SELECT * EXCLUDE (written_at, payload) FROM {{file_elements}}
