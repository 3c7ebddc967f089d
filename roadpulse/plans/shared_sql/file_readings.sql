-- The readings in the raw files.
SELECT * FROM {{file_elements}} WHERE NOT rejected
