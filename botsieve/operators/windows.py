"""Count requests in tumbling windows and apply the rule to the counts.

These are plain aggregations, so partial aggregation before the shuffle mitigates skew from hot IPs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import COUNT_COLUMNS, request_counts, sum_columns
from botsieve.functions.entries import format_summary
from botsieve.functions.times import floor_to
from botsieve.operators.requests import join_per_batch
from botsieve.rule import Rule


def count_windows(requests: DataFrame, rule: Rule, key: str = "ip") -> DataFrame:
    """Count requests, clicks and transitions per key and epoch-aligned window ``[window_start, window_end)``."""
    return (
        requests.groupBy(
            key, floor_to("event_time", rule.window_s).alias("window_start")
        )
        .agg(*request_counts())
        .selectExpr(
            key,
            "window_start",
            f"window_start + {rule.window_s} AS window_end",
            *COUNT_COLUMNS,
        )
    )


def find_bot_windows(requests: DataFrame, rule: Rule, key: str = "ip") -> DataFrame:
    """Return the windows that violate the rule."""
    return count_windows(requests, rule, key).filter(rule.broken_by())


def summarize_windows(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return each IP's request and click totals, active and bot window counts, and ``peak`` requests per window."""
    return (
        count_windows(requests, rule)
        .groupBy("ip")
        .agg(
            *sum_columns("requests", "clicks"),
            F.expr("count(*) AS active_windows"),
            F.count_if(rule.broken_by()).alias("bot_windows"),
            F.expr("max(requests) AS peak"),
        )
    )


def count_anchored_buckets(
    requests: DataFrame, rule: Rule, force_broadcast: bool = False
) -> DataFrame:
    """Count requests independently per arrival batch, in buckets anchored at the batch's earliest event time.

    This matches the per-batch detector: no request is dropped as late, no state carries across batches, and one old
    request shifts the bucket boundaries for every IP in its batch. Requires ``batch_start``.
    """
    anchors = requests.groupBy("batch_start").agg(F.expr("min(event_time) AS anchor"))
    bucket_start = F.expr(
        f"event_time - (event_time - anchor) % {rule.window_s} AS bucket_start"
    )
    return (
        join_per_batch(requests, anchors, force_broadcast)
        .groupBy("batch_start", "ip", bucket_start)
        .agg(*request_counts(), rule.broken_by("count(*)").alias("is_bot"))
    )


def detect_bots_per_batch(
    requests: DataFrame, rule: Rule, force_broadcast: bool = False
) -> DataFrame:
    """Return the per-batch detector's bot set writes: one summary for each bucket that violates the rule."""
    return (
        count_anchored_buckets(requests, rule, force_broadcast)
        .filter("is_bot")
        .select(
            "ip",
            format_summary().alias("summary"),
            F.expr("batch_start AS flagged_at"),
            "bucket_start",
        )
    )
