SELECT partition_id, msg_offset, msg_key, payload
FROM topic_messages
LEFT JOIN (SELECT * FROM {{positions}} WHERE group_name = 'raw-lander') USING (partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
