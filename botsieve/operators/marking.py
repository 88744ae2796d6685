"""Flag the requests that came from bots.

In event time, a second is a *trigger* for an IP if its cumulative request count from the start of the window through
that second violates the rule. A trigger blocks the IP for one TTL, starting at that same second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import sum_columns
from botsieve.functions.times import floor_to
from botsieve.operators.expiry import TtlIntervals
from botsieve.operators.joins import LookupTable
from botsieve.operators.timeline import (
    PRECEDING_ROWS_FRAME,
    count_per_second,
    with_time_buckets,
)
from botsieve.rule import Rule

# Windows up to this length use one counter per second, so finding triggers takes one shuffle instead of two.
SHORT_WINDOW_S = 20


def mark_listed(requests: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``is_bot``: whether the request's IP is in ``blocklist``, which may contain duplicates."""
    bots = blocklist.selectExpr("ip", "true AS is_bot").distinct()
    joined = LookupTable(bots, "ip").join_to(requests)
    return joined.selectExpr(
        *(f"`{column}`" for column in requests.columns), "is_bot IS NOT NULL AS is_bot"
    )


def find_triggers(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return the ``ip`` and ``event_time`` of every trigger."""
    offset_sql = f"pmod(event_time, {rule.window_s})"
    windowed = requests.selectExpr(
        "ip", f"event_time - {offset_sql} AS window_start", f"{offset_sql} AS second"
    )
    if rule.window_s <= SHORT_WINDOW_S:
        counters = ", ".join(
            f"count_if(second <= {offset})" for offset in range(rule.window_s)
        )
        active_seconds = (
            windowed.groupBy("ip", "window_start")
            .agg(F.expr(f"array({counters}) AS counters"))
            .filter(rule.broken_by("element_at(counters, -1)"))
            .selectExpr("*", "posexplode(counters) AS (second, so_far)")
            .filter("so_far > coalesce(get(counters, second - 1), 0)")
        )
    else:
        running_count = F.expr(
            "sum(count(*)) OVER (PARTITION BY ip, window_start ORDER BY second) AS so_far"
        )
        active_seconds = windowed.groupBy("ip", "window_start", "second").agg(
            running_count
        )
    return active_seconds.filter(rule.broken_by("so_far")).selectExpr(
        "ip", "window_start + second AS event_time"
    )


def build_block_intervals(requests: DataFrame, rule: Rule) -> TtlIntervals:
    """Build the intervals during which each IP is blocked by the triggers in ``requests``."""
    return TtlIntervals(find_triggers(requests, rule), "event_time", rule.ttl_s)


def mark_by_event_time(requests: DataFrame, rule: Rule) -> DataFrame:
    """Add ``is_bot``: whether the IP was blocked at the request's event time, based on triggers in the same input."""
    return build_block_intervals(requests, rule).flag(requests, at="event_time")


def mark_seconds(requests: DataFrame, rule: Rule) -> DataFrame:
    """Compute the ``mark_by_event_time`` flags per IP and second, for reports that need no request-level detail.

    No join is required. In addition to the counts, each row has ``stretch`` (its time bucket), ``is_trigger``,
    ``is_bot`` and ``since_trigger``, the seconds since the previous trigger, which may be null beyond one TTL.
    """
    running_count = "sum(requests) OVER (PARTITION BY ip, stretch, window_start ORDER BY event_time)"
    window_spec = f"PARTITION BY ip, stretch ORDER BY window_start, event_time {PRECEDING_ROWS_FRAME}"
    return (
        with_time_buckets(
            count_per_second(requests),
            "event_time",
            lookback_s=rule.ttl_s + rule.window_s,
        )
        .repartition("ip", "stretch")
        .withColumn("window_start", floor_to("event_time", rule.window_s))
        .withColumn("is_trigger", rule.broken_by(running_count))
        .withColumn(
            "since_trigger",
            F.expr(
                f"event_time - max(if(is_trigger, event_time, NULL)) OVER ({window_spec})"
            ),
        )
        .filter("NOT borrowed")
        .withColumn(
            "is_bot",
            F.expr(f"is_trigger OR coalesce(since_trigger < {rule.ttl_s}, false)"),
        )
    )


def find_episodes(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return each contiguous period during which an IP was blocked, with its request and click counts."""
    is_start = f"is_trigger AND coalesce(since_trigger > {rule.ttl_s}, true)"
    opened_at = f"max(if({is_start}, event_time, NULL)) OVER (PARTITION BY ip, stretch ORDER BY window_start, event_time)"
    segments = (
        mark_seconds(requests, rule)
        .filter("is_bot")
        .withColumn("opened_at", F.expr(opened_at))
        .groupBy("ip", "stretch", "opened_at")
        .agg(
            F.expr("max(event_time) FILTER (WHERE is_trigger) AS last_trigger"),
            *sum_columns("requests", "clicks"),
        )
    )
    # A segment with no episode start in its own time bucket continues the IP's latest episode.
    over_clause = "OVER (PARTITION BY ip ORDER BY stretch, opened_at NULLS FIRST)"
    return (
        segments.selectExpr(
            "*",
            f"max(opened_at) {over_clause} AS blocked_from",
            f"count(opened_at) {over_clause} AS number",
        )
        .groupBy("ip", "blocked_from")
        .agg(
            F.expr(f"max(last_trigger) + {rule.ttl_s} AS blocked_until"),
            F.expr("max(number) AS episode_no"),
            *sum_columns("requests", "clicks"),
        )
    )


def measure_detection_delay(requests: DataFrame, rule: Rule) -> DataFrame:
    """Count each detected IP's unblocked requests, both before its first block and between or after its blocks."""
    is_undetected = "NOT is_trigger AND since_trigger IS NULL"
    bucket_stats = (
        mark_seconds(requests, rule)
        .groupBy("ip", "stretch")
        .agg(
            F.expr("min(event_time) AS first_seen"),
            F.expr("min(event_time) FILTER (WHERE is_trigger) AS own_trigger"),
            F.expr(f"sum(if({is_undetected}, requests, 0)) AS early_requests"),
            F.expr(f"sum(if({is_undetected}, clicks, 0)) AS early_clicks"),
            F.expr("sum(if(is_bot, 0, requests)) AS unmarked"),
        )
    )
    requests_before = "sum(if(stretch <= first_trigger, early_requests, 0))"
    return (
        bucket_stats.selectExpr(
            "*", "min(own_trigger) OVER (PARTITION BY ip) AS first_trigger"
        )
        .filter("first_trigger IS NOT NULL")
        .groupBy("ip")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("min(first_trigger) AS first_trigger"),
            F.expr(f"{requests_before} AS requests_before"),
            F.expr(
                "sum(if(stretch <= first_trigger, early_clicks, 0)) AS clicks_before"
            ),
            F.expr(f"sum(unmarked) - {requests_before} AS unmarked_after"),
        )
    )
