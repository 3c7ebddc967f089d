SELECT * EXCLUDE (msg_key, payload, appended_at, rejected) FROM {{messages}} WHERE NOT rejected
