-- Each consumer group's latest commit for each partition.
SELECT group_name, partition_id, next_offset
FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY group_name, partition_id ORDER BY committed_at DESC, commit_id DESC
) = 1
