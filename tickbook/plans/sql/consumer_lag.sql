-- Per group and partition: resume offset, end offset and messages left to read.
WITH latest AS (
    SELECT group_name, topic_partition,
           arg_max(committed_offset, (epoch_us(committed_at), committed_offset)) AS resume_offset
    FROM offset_commits GROUP BY 1, 2
), groups AS (SELECT unnest(list(DISTINCT group_name)) AS group_name FROM offset_commits),
parts AS (SELECT topic_partition, max(partition_offset) + 1 AS end_offset FROM trade_messages GROUP BY 1)
SELECT g.group_name, p.topic_partition, coalesce(l.resume_offset, 0) AS resume_offset, p.end_offset,
       (SELECT count(*) FROM trade_messages m WHERE m.topic_partition = p.topic_partition
          AND m.partition_offset >= coalesce(l.resume_offset, 0)) AS lag
FROM parts p, (SELECT list(DISTINCT group_name) AS gs FROM offset_commits) s, unnest(s.gs) AS g(group_name)
LEFT JOIN latest l ON l.group_name = g.group_name AND l.topic_partition = p.topic_partition
