"""Tests for TTL expiry and request marking."""

import pytest

from botsieve.operators.blocklist import get_active_entries
from botsieve.operators.bot_set import BotSet
from botsieve.operators.expiry import TtlIntervals
from botsieve.operators.marking import mark_by_event_time, mark_listed, mark_seconds
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import BLOCKLIST_SCHEMA, BOT_SET_WRITES_SCHEMA
from tests import brute_force
from tests.odd_tables import make_edge_case_traffic
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    create_df,
    hits,
    create_requests_df,
)

FLAGGED_AT = {"a": 0, "b": 500, "c": 2000}


def test_block_starts_at_first_trigger_and_expires_one_ttl_after_last(spark):
    is_bot_by_second = {0: False, 1: True, 5: True, 604: True, 605: False}
    traffic = hits(18, "a", 0) + [
        hit for second in is_bot_by_second for hit in hits(1, "a", second)
    ]
    marked_df = mark_by_event_time(create_requests_df(spark, traffic), DEFAULT_RULE)
    expected = [(hit.time, is_bot_by_second[hit.time - MIDNIGHT]) for hit in traffic]
    assert_same_rows(marked_df.select("event_time", "is_bot"), expected)


@pytest.mark.parametrize(
    "rule",
    [
        Rule(threshold=5, window_s=7, ttl_s=3),
        Rule(threshold=20, window_s=1, ttl_s=100_000, inclusive=False),
        Rule(threshold=12, window_s=700, ttl_s=45),
    ],
)
def test_event_time_marking_matches_brute_force_for_custom_rules(spark, rule):
    traffic = brute_force.filter_valid_requests(make_edge_case_traffic(seed=8))
    flags = brute_force.flags_by_event_time(traffic, rule)
    requests_df = create_requests_df(spark, traffic)

    assert_same_rows(
        mark_by_event_time(requests_df, rule).select("request_id", "is_bot"),
        enumerate(flags),
    )
    expected_per_second = {
        (hit.ip, hit.time, flag) for hit, flag in zip(traffic, flags, strict=True)
    }
    assert_same_rows(
        mark_seconds(requests_df, rule).select("ip", "event_time", "is_bot"),
        expected_per_second,
    )


@pytest.mark.parametrize(
    ("as_of", "listed"),
    [(-1, ""), (599, "ab"), (600, "b"), (1100, ""), (2000, "c"), (None, "c")],
)
def test_blocklist_entries_expire_independently(spark, as_of, listed):
    entries_df = create_df(
        spark,
        [(ip, 0, 20, 20, 0, ts, ts + 600) for ip, ts in FLAGGED_AT.items()],
        BLOCKLIST_SCHEMA,
    )
    assert {row.ip for row in get_active_entries(entries_df, as_of).collect()} == set(
        listed
    )


def test_bot_set_members_share_one_ttl(spark):
    members = {
        -1: "",
        499: "a",
        599: "ab",
        600: "ab",
        1099: "ab",
        1100: "",
        2000: "c",
        2600: "",
    }
    writes_df = create_df(
        spark, [(ip, None, ts) for ip, ts in FLAGGED_AT.items()], BOT_SET_WRITES_SCHEMA
    )
    probes = [(ip, second) for ip in FLAGGED_AT for second in members]
    flagged_df = BotSet(writes_df, DEFAULT_RULE).flag(
        create_df(spark, probes, "ip STRING, second BIGINT"), at="second"
    )
    assert_same_rows(
        flagged_df, [(ip, second, ip in members[second]) for ip, second in probes]
    )


def test_ttl_intervals_match_per_second_brute_force(spark):
    ttl_s = 5
    write_times = {"a": [-7, -7, -2, 0, 6, 15, 20, 26], "b": [4], "c": []}
    writes_df = create_df(
        spark,
        [(ip, t) for ip in write_times for t in write_times[ip]],
        "ip STRING, t BIGINT",
    )
    intervals = TtlIntervals(writes_df, "t", ttl_s)
    is_active = {
        (ip, t): any(0 <= t - s < ttl_s for s in write_times[ip])
        for ip in write_times
        for t in range(-15, 40)
    }

    probes_df = create_df(spark, list(is_active), "ip STRING, t BIGINT")
    assert_same_rows(
        intervals.flag(probes_df, at="t"),
        [(*probe, flag) for probe, flag in is_active.items()],
    )
    transitions = [
        (ip, t, flag)
        for (ip, t), flag in is_active.items()
        if flag != is_active.get((ip, t - 1), False)
    ]
    assert_same_rows(
        intervals.changes(),
        [(ip, t, "block" if flag else "release") for ip, t, flag in transitions],
    )


def test_duplicate_blocklist_entries_do_not_duplicate_requests(spark):
    requests_df = create_requests_df(spark, hits(2, "listed", 0) + hits(1, "other", 0))
    marked_df = mark_listed(
        requests_df, create_df(spark, 3 * [("listed",)], "ip STRING")
    )
    assert_same_rows(
        marked_df.select("request_id", "is_bot"), [(0, True), (1, True), (2, False)]
    )
