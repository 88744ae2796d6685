"""Tests for how the parameter sweep over window lengths and thresholds scales with input size."""

import re

from botsieve.operators.sweeps import sweep_windows_and_thresholds
from tests.support import assert_same_rows, physical_plan


def steady_requests(spark, minutes):
    """Generate one request per second for each of 1,000 IP addresses."""
    return spark.range(60_000 * minutes).selectExpr(
        "string(id % 1000) AS ip", "id div 1000 AS event_time", "'view' AS event_type"
    )


def test_shuffle_partition_count_scales_with_input_size(spark):
    plans = (
        physical_plan(sweep_windows_and_thresholds(steady_requests(spark, minutes)))
        for minutes in (50, 500)
    )
    small_input_partitions, large_input_partitions = (
        int(re.search(r"hashpartitioning\(ip#\d+, span#\d+L, (\d+)\)", plan)[1])
        for plan in plans
    )
    assert large_input_partitions == 10 * small_input_partitions


def test_windows_are_not_split_across_partitions(spark):
    sweep_df = sweep_windows_and_thresholds(
        steady_requests(spark, 25), thresholds=(30,)
    )
    expected_flagged = [
        (30, 30, 50_000, 1000, 1_500_000),
        (60, 30, 25_000, 1000, 1_500_000),
    ]
    assert_same_rows(sweep_df, [(5, 30, 0, 0, 0), (10, 30, 0, 0, 0), *expected_flagged])
