"""Evaluate the detectors on historical data, and compare alternative parameter settings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import labels, lateness, sweeps
from botsieve.operators.marking import measure_detection_delay
from botsieve.operators.requests import with_batch_start
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.sources.tables import read_labels, read_requests


def variant_disagreements(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare which IPs the stateful and strict per-batch detectors flag, and the batch where each first flags them."""
    requests = with_batch_start(read_requests(spark, data_dir), rule)
    return sweeps.compare_detectors(requests, rule, replace(rule, inclusive=False))


def late_requests(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List the requests that arrive too late for the stateful detector to count."""
    return lateness.find_late_requests(
        with_batch_start(read_requests(spark, data_dir), rule), rule
    )


def batch_watermark_progress(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Track the watermark per batch to show when a future-dated event makes all other requests late."""
    return lateness.measure_watermark_progress(
        with_batch_start(read_requests(spark, data_dir), rule), rule
    )


def watermark_sweep(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare watermark delays by dropped requests and missed detections."""
    return sweeps.sweep_watermarks(
        with_batch_start(read_requests(spark, data_dir), rule), rule
    )


def threshold_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection counts across combinations of window duration and threshold."""
    return sweeps.sweep_windows_and_thresholds(read_requests(spark, data_dir))


def ttl_sweep(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compare blocklist TTLs by the requests flagged and the time that IPs spend blocked."""
    return sweeps.sweep_ttls(read_requests(spark, data_dir), rule)


def detection_delay(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count each bot's unblocked requests before its first block and after its blocks expire."""
    return measure_detection_delay(read_requests(spark, data_dir), rule)


def rule_against_labels(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Classify labelled IPs as true positives, false negatives, false positives or true negatives under the rule."""
    return labels.evaluate_rule(
        read_requests(spark, data_dir), read_labels(spark, data_dir), rule
    )


def learn_threshold(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find the request threshold that best separates labelled bots from labelled humans."""
    return labels.score_thresholds(
        read_requests(spark, data_dir), read_labels(spark, data_dir), rule
    )
