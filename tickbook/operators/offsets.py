"""Consumer-group progress on the trade topic: resume points and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resume_points(commits: DataFrame) -> DataFrame:
    """Per group and partition, the offset of the latest commit.

    Latest by ``committed_at``; ties go to the larger offset.  A later commit
    with a lower offset (a rebalance) still wins.  A commit that names no
    partition or offset says nothing about any.  ``max_by`` is a partial
    aggregate, so a busy group does not gather its commits in one task.
    """
    latest = F.max_by(F.col("committed_offset"), F.when(F.col("committed_offset").isNotNull(), F.struct("committed_at", "committed_offset")))
    return commits.groupBy("group_name", "topic_partition").agg(latest.alias("resume_offset"))


def _with_groups(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Each message once per consumer group, with the group's resume offset (0 without commit).

    Commits are first reduced to one row per group and partition.  These few
    rows, whose number is configuration, ride along as one scalar-subquery
    map, so no message is shuffled to find its resume point.
    """
    points = resume_points(commits).groupBy("group_name").agg(
        F.map_from_entries(F.filter(F.collect_list(F.struct("topic_partition", "resume_offset")),
                                    lambda p: p["topic_partition"].isNotNull())).alias("offsets"))
    groups = points.agg(F.sort_array(F.collect_list(F.struct("group_name", F.map_entries("offsets").alias("offsets"))))
                        .alias("g")).scalar()
    each = messages.withColumn("_group", F.explode(groups))
    resume = F.try_element_at(F.map_from_entries("_group.offsets"), F.col("topic_partition"))
    return each.select("*", F.col("_group.group_name").alias("group_name"),
                       F.coalesce(resume, F.lit(0)).cast("bigint").alias("resume_offset")).drop("_group")


def pending_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages each group still has to read: offset at or after its resume point."""
    j = _with_groups(messages.select("message_id", "topic_partition", "partition_offset"), commits)
    return j.where(F.col("partition_offset") >= F.col("resume_offset")) \
        .select("group_name", "message_id", "topic_partition", "partition_offset")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: resume offset, end offset (largest + 1) and lag.

    Lag counts the messages at or after the resume point.  The per-message
    test is folded into a partial aggregate, so only one row per task and
    (group, partition) is shuffled.
    """
    j = _with_groups(messages.select("topic_partition", "partition_offset"), commits)
    return j.groupBy("group_name", "topic_partition").agg(
        F.first("resume_offset").alias("resume_offset"),
        (F.max("partition_offset") + 1).cast("bigint").alias("end_offset"),
        F.count_if(F.col("partition_offset") >= F.col("resume_offset")).cast("bigint").alias("lag"))
