"""Count requests across arrival batches like the stateful detector, closing windows as the watermark advances.

A batch's watermark is the maximum event time of all earlier batches, minus the rule's watermark delay. A request is
late if its window ends at or before the watermark of its batch. Batches are derived from the arrival times in the
data, so results are the same whether they are processed live, several at once, or in a backfill. All inputs require a
``batch_start`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import COUNT_COLUMNS, sum_columns
from botsieve.functions.times import MIN_TIME_SENTINEL, floor_to
from botsieve.operators.requests import with_count_indicators, join_per_batch
from botsieve.operators.timeline import PRECEDING_ROWS_FRAME, TIME_BUCKET_S
from botsieve.rule import Rule

# Detector state for an open window. event_time is the maximum seen in that window.
OPEN_WINDOWS_SCHEMA = (
    "ip STRING, event_time BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT"
)


def compute_batch_watermarks(
    df: DataFrame, rule: Rule, few_batches: bool = False
) -> DataFrame:
    """Compute each batch's ``watermark``, which is null for the first batch.

    The running maximum is partitioned by day, so only one value per day is shared between tasks. Set
    ``few_batches`` to use a single partition when the number of batches is known to be small.
    """
    batches = df.groupBy("batch_start").agg(F.expr("max(event_time) AS latest"))
    if few_batches:
        batches = batches.coalesce(1).selectExpr(
            "*", "spark_partition_id() AS stretch", "NULL AS earlier_days"
        )
    else:
        batches = batches.withColumn(
            "stretch",
            floor_to(f"coalesce(batch_start, {MIN_TIME_SENTINEL})", TIME_BUCKET_S),
        )
        prior_days_max = F.expr(
            f"max(max(latest)) OVER (ORDER BY stretch {PRECEDING_ROWS_FRAME}) AS earlier_days"
        )
        batches = batches.join(
            batches.groupBy("stretch").agg(prior_days_max), "stretch", "left"
        )
    same_day_max = f"max(latest) OVER (PARTITION BY stretch ORDER BY batch_start {PRECEDING_ROWS_FRAME})"
    return batches.selectExpr(
        "batch_start",
        f"greatest(earlier_days, {same_day_max}) - {rule.watermark_s} AS watermark",
    )


def with_lateness(df: DataFrame, rule: Rule, few_batches: bool = False) -> DataFrame:
    """Add each row's ``window_start``, its batch's ``watermark``, and an ``is_late`` flag."""
    return (
        join_per_batch(df, compute_batch_watermarks(df, rule, few_batches), few_batches)
        .withColumn("window_start", floor_to("event_time", rule.window_s))
        .withColumn(
            "is_late",
            F.expr(f"coalesce(window_start + {rule.window_s} <= watermark, false)"),
        )
    )


def compute_running_counts(
    requests: DataFrame,
    rule: Rule,
    open_windows: DataFrame | None = None,
    few_batches: bool = False,
) -> DataFrame:
    """Compute each window's cumulative counts after every batch that updates it, excluding late requests.

    ``open_windows`` holds the state from previously processed batches. It is treated as a batch with a null
    ``batch_start``, which sorts first. Its event times restore the watermark, because the window with the maximum
    event time seen so far is always open.

    ``added`` is the number of requests the batch contributed, and ``is_latest`` marks the last row of each window.
    """
    increments = with_count_indicators(requests).select(
        "batch_start", "ip", "event_time", *COUNT_COLUMNS
    )
    if open_windows is not None:
        increments = increments.unionByName(open_windows, allowMissingColumns=True)
    over_clause = "OVER (PARTITION BY ip, window_start ORDER BY batch_start)"
    return (
        with_lateness(increments, rule, few_batches)
        .filter("NOT is_late")
        .groupBy("batch_start", "ip", "window_start")
        .agg(F.expr("max(event_time) AS event_time"), *sum_columns(*COUNT_COLUMNS))
        .selectExpr(
            "batch_start",
            "ip",
            "window_start",
            "requests AS added",
            *(f"sum({column}) {over_clause} AS {column}" for column in COUNT_COLUMNS),
            f"max(event_time) {over_clause} AS event_time",
            f"lead(requests) {over_clause} IS NULL AS is_latest",
        )
    )


def alerts(counts: DataFrame, rule: Rule) -> DataFrame:
    """Filter ``compute_running_counts`` to rule violations. ``is_first`` marks the batch that crossed the threshold."""
    return counts.filter(
        f"batch_start IS NOT NULL AND requests >= {rule.least_bot_requests}"
    ).selectExpr(
        "batch_start",
        "ip",
        "window_start",
        *COUNT_COLUMNS,
        f"requests - added < {rule.least_bot_requests} AS is_first",
    )


def find_late_requests(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return the requests that arrived after their window had closed."""
    window_end = f"window_start + {rule.window_s} AS window_end"
    late_requests = with_lateness(requests, rule).filter("is_late")
    return late_requests.selectExpr(
        "request_id", "ip", "event_time", window_end, "batch_start", "watermark"
    )


def measure_watermark_progress(requests: DataFrame, rule: Rule) -> DataFrame:
    """Report volume, time range and lateness per batch. ``blinded`` means the watermark has reached the batch end."""
    return (
        with_lateness(requests, rule)
        .groupBy("batch_start")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
            F.expr("max(watermark) AS watermark"),
            F.expr("count_if(is_late) AS late_requests"),
            F.expr(
                f"coalesce(max(watermark) >= batch_start + {rule.batch_s}, false) AS blinded"
            ),
        )
    )
