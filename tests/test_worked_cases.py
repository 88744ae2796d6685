"""Boundary cases with manually calculated results for each query that is otherwise only compared with SQL.

All traffic is synthetic. Timestamps are small epoch seconds, so the expected rows are easy to verify manually.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from botsieve.plans.catalog import QUERIES
from tests.support import (
    Hit,
    as_requests,
    assert_same_rows,
    to_utc_datetime,
    write_tables,
)


def at(event_time, count=1, ip="a", kind="click", url="u", arrival=None):
    return count * [
        Hit(ip, event_time, event_time if arrival is None else arrival, kind, url)
    ]


def requests(*hit_groups):
    return {"web_requests": as_requests(hit for group in hit_groups for hit in group)}


def record(event_time, url="u"):
    return at(event_time, url=url)[0].record()


def log_files(**files):
    numbered_files = (
        (name, arrival, enumerate(lines, 1))
        for name, (arrival, *lines) in files.items()
    )
    return {
        "log_lines": [
            (name, n, line, to_utc_datetime(arrival))
            for name, arrival, lines in numbered_files
            for n, line in lines
        ]
    }


def verdicts(*rows):
    return {
        "ip_labels": [
            (ip, label, to_utc_datetime(labelled_at)) for ip, label, labelled_at in rows
        ]
    }


def make_lockstep_hits(ips, event_times, url="u"):
    return [
        hit
        for ip in ips
        for event_time in event_times
        for hit in at(event_time, ip=ip, url=url)
    ]


# The 20th request occurs at second 9, so IP "a" is blocked from second 9 through 608.
BLOCKED_FROM_9 = (at(0, 19, kind="view"), at(9), at(608), at(609))

LOCKSTEP = requests(
    make_lockstep_hits("ab", [0, 10, 20]),
    make_lockstep_hits("bc", [30, 40]),
    make_lockstep_hits("bc", [40], url="v"),
    at(500, 20, ip="c", url=None),
    # Only two shared (URL, window) buckets count for "d" and "e": the third has 51 IPs, exceeding the limit.
    make_lockstep_hits("de", [50, 60]),
    make_lockstep_hits(["d", "e", *map(str, range(49))], [70]),
    # "g" shares only 3 of its 16 buckets with "f", below the 20% overlap threshold.
    make_lockstep_hits("fg", [80, 90, 100]),
    make_lockstep_hits("g", range(110, 240, 10)),
)

CASES = {
    "log_file_audit": (
        log_files(
            whole=(0, f"[{record(7)},", f"{record(5)},", "]"),
            spaced=(0, f" [{record(1)},", "] "),
        ),
        [("whole", 3, True, True, 2, 5, 7), ("spaced", 2, False, False, 0, None, None)],
    ),
    "reshipped_log_files": (
        log_files(
            a=(2, "x", "y"),
            b=(1, "x", "y"),
            c=(1, "x", "y"),
            swapped=(3, "y", "x"),
            e=(0, "[]"),
            f=(1, "[]"),
        ),
        [("a", "b", 2), ("c", "b", 2)],
    ),
    "consumer_lag": (
        {
            "topic_messages": [
                (0, 5, to_utc_datetime(1), None),
                (0, 9, to_utc_datetime(2.9), b""),
                (1, 0, to_utc_datetime(3), b""),
            ],
            "offset_commits": [
                ("g", 0, 10, to_utc_datetime(1)),
                ("g", 0, 5, to_utc_datetime(2)),
                ("g", 0, 9, to_utc_datetime(2)),
            ]
            + [("h", 0, 10, to_utc_datetime(1))],
        },
        [
            ("g", 0, 9, 1, 2),
            ("g", 1, None, 1, 3),
            ("h", 0, 10, 0, None),
            ("h", 1, None, 1, 3),
        ],
    ),
    "request_quality_by_hour": (
        requests(
            at(3609, arrival=3599.9, ip=""),
            at(3610, arrival=3599.9, kind=" Click "),
            at(10**10, arrival=3600, kind=None, url=""),
        ),
        [(0, 2, 1, 0, 0, 0, 1, 1), (3600, 1, 0, 1, 1, 1, 0, 0)],
    ),
    "parser_disagreements": (
        {
            "topic_messages": [
                (0, offset, to_utc_datetime(0), payload.encode())
                for offset, payload in enumerate(
                    [
                        record(1),
                        record(1, "a,b"),
                        record(1)[:-1],
                        record(1, "a b"),
                        "text",
                    ]
                )
            ]
        },
        [(0, 1, "json_only"), (0, 2, "positional_only"), (0, 3, "values")],
    ),
    "click_heavy_windows": (
        requests(
            at(0, 14),
            at(9, 7, kind=None),
            at(10, 13),
            at(10, 7, kind="Click"),
            at(20, 20),
            at(30, 19),
        ),
        [("a", 0, 21, 14, 7, 2.0, False), ("a", 20, 20, 20, 0, None, True)],
    ),
    "repeat_inflated_windows": (
        requests(
            *(
                at(event_time, url=str(page))
                for event_time in (0, 10)
                for page in range(18)
            ),
            at(0, 2, url=None),
            at(10, url=None),
            at(10, url=""),
        ),
        [("a", 0, 20, 19)],
    ),
    "subnet_floods": (
        requests(
            at(0, 19, "1.2.3.4") + at(9, 1, "1.2.3.5") + at(0, 20, "1.2.3.6"),
            at(10, 19, "1.2.3.4") + at(10, 1, "1.2.3.5 "),
        ),
        [("1.2.3", 0, 20, 2)],
    ),
    "url_floods": (
        requests(
            at(9, 5),
            at(10, 19),
            at(610, 19),
            at(619, ip="b"),
            at(1210, 20),
            at(0, 20, url=None),
        ),
        [("u", 610, 20, 2, 19)],
    ),
    "steady_cadence_ips": (
        requests(
            make_lockstep_hits("a", [0, *range(0, 20, 2), *range(20, 51, 3)]),
            make_lockstep_hits("b", range(0, 40, 2)),
            make_lockstep_hits("c", range(30)),
        ),
        [("a", 20, 2, 0.5)],
    ),
    "lockstep_ip_pairs": (LOCKSTEP, [("a", "b", 3, 1), ("b", "c", 3, 2)]),
    "botnet_components": (LOCKSTEP, [(ip, "a", 3, 1) for ip in "abc"]),
    "blocklist_size_timeline": (
        {
            "blocklist_writes": [
                (ip, None, None, None, None, second)
                for ip, second in [("a", 0), ("a", 0), ("b", 1)]
            ]
        },
        [
            (0, 1, 1),
            (60, 2, 1),
            *((second, 2, 0) for second in range(120, 600, 60)),
            (600, 1, 0),
        ],
    ),
    "block_episodes": (
        requests(at(0, 20), at(600, 20, kind="view"), at(1199), at(1200), at(1201, 19)),
        [("a", 0, 1200, 1, 41, 21), ("a", 1201, 1801, 2, 19, 19)],
    ),
    "variant_disagreements": (
        requests(
            at(5, 20, "exact"),
            at(5, 21, "over"),
            at(9, 11, "across"),
            at(10, 10, "across", arrival=9),
        ),
        [
            ("exact", 0, None, "stateful"),
            ("over", 0, 0, "both"),
            ("across", None, 0, "per_batch"),
        ],
    ),
    "detection_delay": (
        requests(*BLOCKED_FROM_9, at(0, 19, "b")),
        [("a", 0, 9, 19, 0, 1)],
    ),
    "rule_against_labels": (
        requests(
            at(0, 20, "a"),
            at(9, 19, "b"),
            at(10, 1, "b"),
            at(0, 20, "c"),
            at(0, 20, "unlabelled"),
        )
        | verdicts(
            *[("a", "human", 1), ("a", "bot", 1), ("b", "bot", 1), ("b", None, 2)],
            *[("c", "bot", 1), ("c", "human", 2), ("d", "human", 1)],
        ),
        [("a", "bot", 20, "caught"), ("b", "bot", 19, "missed")]
        + [("c", "human", 20, "wrongly_blocked"), ("d", "human", 0, "passed")],
    ),
    "learn_threshold": (
        requests(at(0, 3, "a"), at(0, 1, "b"))
        | verdicts(("a", "bot", 1), ("b", "human", 1), ("silent", "bot", 1)),
        [(1, 1, 0, 1, 2 / 3, False), (2, 1, 0, 0, 1.0, False), (3, 1, 0, 0, 1.0, True)]
        + [(threshold, 0, 1, 0, 0.0, False) for threshold in range(4, 101)],
    ),
    "watermark_sweep": (
        # The late event's window ends at second 10, and the maximum event time seen before it arrives is 40.
        requests(at(0, 19), at(40, ip="clock"), at(9, arrival=50)),
        [(delay, 1, 0, 1) for delay in (0, 10, 30)]
        + [(delay, 0, 1, 0) for delay in (60, 300, 600)],
    ),
    "threshold_window_sweep": (
        requests(at(4, 10), at(5, 5)),
        [(5, 10, 1, 1, 10), (5, 15, 0, 0, 0)]
        + [
            (window, threshold, 1, 1, 15)
            for window in (10, 30, 60)
            for threshold in (10, 15)
        ]
        + [
            (window, threshold, 0, 0, 0)
            for window in (5, 10, 30, 60)
            for threshold in (20, 30, 50)
        ],
    ),
    "ttl_sweep": (
        requests(at(0, 20), at(60), at(300, 20)),
        [
            (60, 40, 120, 2),
            (300, 41, 600, 1),
            (600, 41, 900, 1),
            (1800, 41, 2100, 1),
            (3600, 41, 3900, 1),
        ],
    ),
    "bot_share_timeline": (
        requests(*BLOCKED_FROM_9),
        [(0, 20, 1, 1, 1, 1, 0.05), (600, 2, 1, 2, 1, 1, 0.5)],
    ),
    "url_clean_clicks": (
        requests(
            at(0, 20, url=None),
            at(599, url="p?x#y"),
            at(600, url="p#y?x"),
            at(0, ip="b", kind="view", url="?x"),
        ),
        [("p", 2, 1, 1, 1, 1), ("", 1, 0, 0, 0, 1)],
    ),
    "top_bots_per_hour": (
        requests(
            *(at(3599, 20, ip, url=None) for ip in "abcdefghijk"),
            at(3600, url="z"),
            at(3600, url="y"),
        ),
        [(0, rank, ip, 20, None) for rank, ip in enumerate("abcdefghij", 1)]
        + [(3600, 1, "a", 2, "y")],
    ),
    "traffic_rollup": (
        requests(
            at(3599, 20, url="HTTP://X.org:80/"), at(3600, ip="b", url="ftp://x.org")
        ),
        [("x.org", period, 20, 1, 20, 1) for period in ("1970-01-01 00", "*")]
        + [("", period, 1, 1, 0, 0) for period in ("1970-01-01 01", "*")]
        + [
            ("*", "1970-01-01 00", 20, 1, 20, 1),
            ("*", "1970-01-01 01", 1, 1, 0, 0),
            ("*", "*", 21, 2, 20, 1),
        ],
    ),
    "ip_profiles": (
        requests(
            at(0, 2) + at(3, url=None) + at(10, kind=None) + at(30, url="v"),
            at(5, 20, "b"),
            at(7, ip="c", url=None),
        ),
        [
            ("a", 0, 30, 5, 4, 2, 3, 0, 3, 5.0),
            ("b", 5, 5, 20, 20, 1, 1, 1, 20, 0.0),
            ("c", 7, 7, 1, 1, 0, 1, 0, 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in query_names
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
