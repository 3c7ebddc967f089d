-- Every message of the topic, decoded.
WITH payloads AS (
    SELECT * REPLACE (make_timestamp(epoch_us(appended_at)) AS appended_at) FROM topic_messages
)
SELECT * FROM {{decoded_payloads}}
