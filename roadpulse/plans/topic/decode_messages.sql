SELECT * EXCLUDE (msg_key, payload, appended_at), {{clock}} AS event_ts FROM {{messages}}
