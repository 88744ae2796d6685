"""Tests for windowed counts and the detection rule, on inputs small enough to verify by hand."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.operators.lateness import find_late_requests, measure_watermark_progress
from botsieve.operators.patterns import find_rolling_peaks
from botsieve.operators.requests import with_batch_start
from botsieve.operators.timeline import count_gaps
from botsieve.operators.windows import (
    count_windows,
    find_bot_windows,
    detect_bots_per_batch,
)
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from tests.support import MIDNIGHT, assert_same_rows, hits, create_requests_df

THRESHOLD_BOUNDARY_TRAFFIC = [
    *hits(19, "under", 3),
    *hits(20, "exact", 3),
    *hits(21, "over", 3, kind="view"),
    *hits(12, "across a window edge", 9, 3),
    *hits(12, "across a window edge", 10, 3),
    *hits(12, "across a bucket edge", 12, 3),
    *hits(12, "across a bucket edge", 13, 3),
]


def test_detects_single_bot_among_normal_visitors(spark):
    bot_hits = [
        hit for n in range(24) for hit in hits(1, "bot", -1, url=f"/post/{n % 9}")
    ]
    visitor_hits = [
        hit
        for n in range(20)
        for hit in hits(1, f"visitor {n}", -1, kind="click" if n < 7 else "view")
    ]
    requests_df = create_requests_df(spark, bot_hits + visitor_hits)

    window = (MIDNIGHT - 10, MIDNIGHT)
    expected = [("bot", *window, 24, 24, 0)]
    expected += [
        (f"visitor {n}", *window, 1, int(n < 7), int(n >= 7)) for n in range(20)
    ]
    assert_same_rows(count_windows(requests_df, DEFAULT_RULE), expected)
    for rule in (DEFAULT_RULE, STRICT_RULE):
        assert_same_rows(find_bot_windows(requests_df, rule), expected[:1])


@pytest.mark.parametrize(
    ("rule", "bots"),
    [
        (DEFAULT_RULE, {"exact", "over", "across a bucket edge"}),
        (STRICT_RULE, {"over", "across a bucket edge"}),
    ],
)
def test_threshold_is_inclusive_or_strict(spark, rule, bots):
    assert {
        row.ip
        for row in find_bot_windows(
            create_requests_df(spark, THRESHOLD_BOUNDARY_TRAFFIC), rule
        ).collect()
    } == bots


def test_buckets_start_at_earliest_event_in_batch(spark):
    requests_df = with_batch_start(
        create_requests_df(spark, THRESHOLD_BOUNDARY_TRAFFIC), STRICT_RULE
    )
    assert_same_rows(
        detect_bots_per_batch(requests_df, STRICT_RULE).select(
            "summary", "bucket_start"
        ),
        [
            (
                "{ip: over, clickRate: 0, transitionsRate: 21, requestsCount: 21}",
                MIDNIGHT + 3,
            ),
            (
                "{ip: across a window edge, clickRate: 24, transitionsRate: 0, requestsCount: 24}",
                MIDNIGHT + 3,
            ),
        ],
    )


def test_rolling_window_detects_burst_across_midnight(spark):
    requests_df = create_requests_df(
        spark,
        hits(12, "a", -5) + hits(12, "a", 4) + hits(12, "b", -5) + hits(12, "b", 5),
    )
    assert_same_rows(
        find_rolling_peaks(requests_df, DEFAULT_RULE),
        [("a", 24, MIDNIGHT + 4, 12, True)],
    )


def test_request_is_late_once_watermark_from_earlier_batch_closes_its_window(spark):
    traffic = (
        hits(1, "clock", 20, -5)
        + hits(1, "same batch", 0, -1)
        + hits(1, "late", 9, 0)
        + hits(1, "open", 10, 0)
    )
    requests_df = with_batch_start(create_requests_df(spark, traffic), DEFAULT_RULE)
    assert_same_rows(
        find_late_requests(requests_df, DEFAULT_RULE).select("ip", "watermark"),
        [("late", MIDNIGHT + 10)],
    )
    assert_same_rows(
        measure_watermark_progress(requests_df, DEFAULT_RULE).select(
            "watermark", "late_requests", "blinded"
        ),
        [(None, 0, False), (MIDNIGHT + 10, 1, True)],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-3, 3) | st.integers(-300_000, 300_000), min_size=15))
def test_gaps_are_independent_of_time_bucket_boundaries(spark, seconds):
    sorted_seconds = sorted(seconds)
    expected = Counter(
        later - earlier
        for earlier, later in zip(sorted_seconds, sorted_seconds[1:], strict=False)
    )
    requests_df = create_requests_df(
        spark, [hit for second in seconds for hit in hits(1, "a", second)]
    )
    assert_same_rows(count_gaps(requests_df).drop("ip"), expected.items())


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"window_s": -1}, {"ttl_s": 1.5}, {"batch_s": "10"}]
)
def test_invalid_rule_settings_are_rejected(setting):
    with pytest.raises(ValueError, match="whole number"):
        Rule(**setting)
