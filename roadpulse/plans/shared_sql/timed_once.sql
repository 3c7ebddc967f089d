-- The readings with a valid time, without redelivered copies.
SELECT DISTINCT * FROM {{timed}}
