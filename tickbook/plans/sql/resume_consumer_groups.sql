-- Messages each consumer group still has to read from its latest commit.
WITH latest AS (
    SELECT group_name, topic_partition,
           arg_max(committed_offset, (epoch_us(committed_at), committed_offset)) AS resume_offset
    FROM offset_commits GROUP BY 1, 2
)
SELECT g.group_name, m.message_id, m.topic_partition, m.partition_offset
FROM trade_messages m, (SELECT list(DISTINCT group_name) AS gs FROM offset_commits) s, unnest(s.gs) AS g(group_name)
LEFT JOIN latest l ON l.group_name = g.group_name AND l.topic_partition = m.topic_partition
WHERE m.partition_offset >= coalesce(l.resume_offset, 0)
