WITH consumed AS (
    SELECT group_name, partition_id, next_offset, epoch_us(appended_at) AS appended_us,
        next_offset IS NULL OR msg_offset >= next_offset AS is_pending
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
        FROM topic_messages)
    LEFT JOIN {{positions}} USING (group_name, partition_id)
)
SELECT group_name, partition_id, next_offset,
    count(*) FILTER (is_pending) AS pending,
    make_timestamp(min(appended_us) FILTER (is_pending)) AS oldest_pending_at,
    coalesce(max(appended_us) - min(appended_us) FILTER (is_pending), 0) AS lag_us
FROM consumed
GROUP BY group_name, partition_id, next_offset
