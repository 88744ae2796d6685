"""Committed offsets and lag of the topic's consumer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import ARRIVAL_SECOND
from botsieve.operators.joins import LookupTable


def get_current_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds. Ties go to the highest offset."""
    return (
        commits.groupBy("group_name", "partition_no")
        .agg(F.expr("max(struct(committed_at, next_offset)) AS latest"))
        .select(
            "group_name", "partition_no", "latest.next_offset", "latest.committed_at"
        )
    )


def measure_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition: the unread message count and the oldest unread arrival time.

    The topic is scanned once and aggregated to one row per range between consecutive committed offsets. Only
    these few rows are then replicated for each consumer group.
    """
    current_offsets = get_current_offsets(commits)
    partition_offsets = current_offsets.groupBy("partition_no").agg(
        F.expr("collect_set(next_offset) AS marks")
    )
    offset_ranges = (
        LookupTable(partition_offsets, "partition_no")
        .join_to(messages)
        .groupBy(
            "partition_no",
            F.expr("array_max(filter(marks, mark -> mark <= msg_offset)) AS run_start"),
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(f"min({ARRIVAL_SECOND}) AS first_arrival"),
        )
    )
    group_names = commits.agg(F.collect_set("group_name")).scalar()
    is_unread = "next_offset IS NULL OR run_start >= next_offset"
    return (
        offset_ranges.withColumn("group_names", group_names)
        .withColumn("group_name", F.explode("group_names"))
        .join(current_offsets, ["group_name", "partition_no"], "left")
        .groupBy("group_name", "partition_no", "next_offset")
        .agg(
            F.expr(f"sum(if({is_unread}, messages, 0)) AS unread"),
            F.expr(f"min(first_arrival) FILTER (WHERE {is_unread}) AS oldest_unread"),
        )
    )
