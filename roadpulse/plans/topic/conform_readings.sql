SELECT * EXCLUDE (payload) FROM {{measurements}}
