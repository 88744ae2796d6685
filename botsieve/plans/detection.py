"""Detect bursts and other bot patterns in stored requests."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.batch.window_counts import WindowCountTable
from botsieve.functions.counts import COUNT_COLUMNS
from botsieve.functions.times import ARRIVAL_SECOND, HOUR_S
from botsieve.operators import patterns, windows
from botsieve.operators.requests import with_count_indicators, with_batch_start
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from botsieve.session import create_scratch_dir
from botsieve.sources.feeds import split_by_period
from botsieve.sources.tables import read_requests, read_table

DAILY_RULE = Rule(threshold=5, window_s=86_400)


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's contribution to the request, click and transition counts."""
    return with_count_indicators(read_requests(spark, data_dir)).select(
        "request_id", "ip", "event_time", *COUNT_COLUMNS
    )


def window_counts(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count each IP's requests, clicks and transitions per window."""
    return windows.count_windows(read_requests(spark, data_dir), rule)


def bot_windows(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List the windows in which an IP reached the threshold, and indicate whether it exceeded it."""
    flagged = windows.find_bot_windows(read_requests(spark, data_dir), rule)
    return flagged.selectExpr("*", f"requests > {rule.threshold} AS over_limit")


def events_daily_bots(
    spark: SparkSession, data_dir: str, rule: Rule = DAILY_RULE
) -> DataFrame:
    """Apply the detector to sparse application events, using daily windows per user."""
    events = read_table(spark, data_dir, "events").filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    requests = events.selectExpr(
        "user_id", "unix_seconds(ts) AS event_time", "event_type"
    )
    return windows.find_bot_windows(requests, rule, key="user_id")


def anchored_bucket_counts(
    spark: SparkSession, data_dir: str, rule: Rule = STRICT_RULE
) -> DataFrame:
    """Reproduce the per-batch detector's historical counts, in buckets anchored at each batch's earliest event."""
    return windows.count_anchored_buckets(
        with_batch_start(read_requests(spark, data_dir), rule), rule
    )


def per_batch_bot_summaries(
    spark: SparkSession, data_dir: str, rule: Rule = STRICT_RULE
) -> DataFrame:
    """List the summaries that the per-batch detector would have written to the bot set."""
    return windows.detect_bots_per_batch(
        with_batch_start(read_requests(spark, data_dir), rule), rule
    )


def incremental_window_counts(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a stored table of window counts, one arrival hour at a time."""
    counts = WindowCountTable(
        spark, work_dir or create_scratch_dir(spark, "window-counts"), rule
    )
    history = read_requests(spark, data_dir).drop("request_id", "url")
    for load_start, requests in split_by_period(history, ARRIVAL_SECOND, HOUR_S):
        counts.merge(requests, load_start)
    counts.table.compact()
    return counts.read()


def rolling_peak_bots(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find the IPs that reach the threshold in any sliding window, whether or not it is epoch-aligned."""
    return patterns.find_rolling_peaks(read_requests(spark, data_dir), rule)


def click_heavy_windows(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find bursts dominated by clicks, which suggest click fraud rather than crawling."""
    return patterns.find_click_heavy_windows(read_requests(spark, data_dir), rule)


def repeat_inflated_windows(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find bursts that may be false positives caused by duplicate delivery of requests."""
    return patterns.find_repeat_inflated_windows(read_requests(spark, data_dir), rule)


def subnet_floods(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find bursts distributed across IPs in the same subnet."""
    return patterns.find_subnet_floods(read_requests(spark, data_dir), rule)


def url_floods(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find URLs that receive more requests in one window than in the preceding ten minutes."""
    return patterns.find_url_floods(read_requests(spark, data_dir), rule)


def steady_cadence_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-rate bots by the fixed interval between their requests."""
    return patterns.find_steady_cadence(read_requests(spark, data_dir))
