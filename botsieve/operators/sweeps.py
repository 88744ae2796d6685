"""Parameter sweeps over historical requests. Each sweep evaluates all its settings in one shared pass."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import sum_columns
from botsieve.functions.times import floor_to
from botsieve.operators.lateness import alerts, compute_running_counts, with_lateness
from botsieve.operators.marking import mark_seconds
from botsieve.operators.windows import count_anchored_buckets, count_windows
from botsieve.rule import Rule

# Target upper bound on the number of windows, across all lengths, that one task holds in memory.
WINDOWS_PER_TASK = 1_000_000


def sweep_watermarks(
    requests: DataFrame, rule: Rule, delays_s: Sequence[int] = (0, 10, 30, 60, 300, 600)
) -> DataFrame:
    """Count late requests and detected and missed bot windows per watermark delay. Requires ``batch_start``."""
    on_time_counts = [
        F.expr(
            f"count(*) - count_if(window_start + {rule.window_s} <= watermark - {delay}) AS on_time_{delay}"
        )
        for delay in delays_s
    ]
    windows = (
        with_lateness(requests, replace(rule, watermark_s=0))
        .groupBy("ip", "window_start")
        .agg(F.expr("count(*) AS requests"), *on_time_counts)
    )
    threshold = rule.least_bot_requests
    return _aggregate_per_setting(
        windows,
        (
            f"""{delay}L AS delay_s,
                coalesce(sum(requests - on_time_{delay}), 0) AS late_requests,
                count_if(on_time_{delay} >= {threshold}) AS found_windows,
                count_if(on_time_{delay} < {threshold} AND requests >= {threshold}) AS missed_windows"""
            for delay in delays_s
        ),
    )


def sweep_ttls(
    requests: DataFrame, rule: Rule, ttls_s: Sequence[int] = (60, 300, 600, 1800, 3600)
) -> DataFrame:
    """Count marked requests, total blocked seconds and block episodes per TTL.

    A trigger either extends its IP's block by the time since the previous trigger or starts a block of a full TTL.
    """
    return _aggregate_per_setting(
        mark_seconds(requests, replace(rule, ttl_s=max(ttls_s))),
        (
            f"""{ttl}L AS ttl_s,
                coalesce(sum(requests) FILTER (WHERE is_trigger OR since_trigger < {ttl}), 0) AS marked_requests,
                coalesce(sum(least(since_trigger, {ttl})) FILTER (WHERE is_trigger), 0) AS blocked_seconds,
                count_if(is_trigger AND coalesce(since_trigger > {ttl}, true)) AS episodes"""
            for ttl in ttls_s
        ),
    )


def sweep_windows_and_thresholds(
    requests: DataFrame,
    windows_s: Sequence[int] = (5, 10, 30, 60),
    thresholds: Sequence[int] = (10, 15, 20, 30, 50),
) -> DataFrame:
    """Count the windows, IPs and requests that would be flagged for each window length and threshold.

    Requests are pre-aggregated once, in windows sized to the GCD of all lengths. Those counts are repartitioned by
    IP and a time span sized to the LCM of all lengths, then rolled up to each length without another shuffle.

    Each request can open one window of every length, so the partition count scales with the request count to keep
    per-task memory bounded.
    """
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(requests.count() * len(windows_s) / WINDOWS_PER_TASK)
    )
    explode_windows = (
        f"explode(array({', '.join(f'{length}L' for length in windows_s)})) AS window_s"
    )
    explode_thresholds = f"explode(array({', '.join(f'{threshold}L' for threshold in thresholds)})) AS threshold"
    flagged = (
        count_windows(requests, Rule(window_s=math.gcd(*windows_s)))
        .withColumn("span", floor_to("window_start", math.lcm(*windows_s)))
        .repartition(num_partitions, "ip", "span")
        .selectExpr("*", explode_windows)
        .groupBy("ip", "span", "window_s", F.expr("(window_start - span) div window_s"))
        .agg(*sum_columns("requests"))
        .filter(f"requests >= {min(thresholds)}")
        .selectExpr("ip", "requests", "window_s", explode_thresholds)
        .filter("requests >= threshold")
    )
    param_grid = requests.sparkSession.sql(f"SELECT {explode_windows}").selectExpr(
        "window_s", explode_thresholds
    )
    return (
        flagged.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_s", "threshold")
        .agg(
            F.expr("count(requests) AS bot_windows"),
            F.expr("count(DISTINCT ip) AS bot_ips"),
            F.expr("coalesce(sum(requests), 0) AS bot_requests"),
        )
    )


def compare_detectors(
    requests: DataFrame, stateful_rule: Rule, per_batch_rule: Rule
) -> DataFrame:
    """Return each detector's first flagged batch for every IP flagged by either. Requires ``batch_start``."""
    stateful = alerts(compute_running_counts(requests, stateful_rule), stateful_rule)
    per_batch = count_anchored_buckets(requests, per_batch_rule).filter("is_bot")
    return (
        stateful.selectExpr("ip", "batch_start AS stateful")
        .unionByName(
            per_batch.selectExpr("ip", "batch_start AS per_batch"),
            allowMissingColumns=True,
        )
        .groupBy("ip")
        .agg(
            F.expr("min(stateful) AS stateful_first"),
            F.expr("min(per_batch) AS per_batch_first"),
        )
        .selectExpr(
            "*",
            """CASE WHEN per_batch_first IS NULL THEN 'stateful'
                    WHEN stateful_first IS NULL THEN 'per_batch'
                    ELSE 'both' END AS flagged_by""",
        )
    )


def _aggregate_per_setting(df: DataFrame, aggregates: Iterable[str]) -> DataFrame:
    """Evaluate several lists of SQL aggregates in one pass and return one row per list, even for empty input."""
    structs_sql = ", ".join(f"struct({columns})" for columns in aggregates)
    return df.selectExpr(f"array({structs_sql}) AS results").selectExpr(
        "inline(results)"
    )
