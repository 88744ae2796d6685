"""Tests that approximate queries stay within their error bounds, using exact counts from plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from botsieve.operators import sketches
from botsieve.plans import estimates
from botsieve.sources.stores import SnapshotTable
from botsieve.sources.tables import read_requests, read_table
from tests.support import as_requests, hits, to_utc_datetime, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a high-cardinality dataset with far more IPs and URLs than any sketch has counters."""
    rng = random.Random(0)

    def random_key():
        return str(int(rng.paretovariate(0.6)) if rng.random() < 0.4 else rng.random())

    traffic = [
        hit
        for _ in range(60_000)
        for hit in hits(1, random_key(), rng.randrange(-3600, 3600), url=random_key())
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), web_requests=as_requests(traffic)
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def requests(spark, data_dir):
    return read_requests(spark, data_dir).drop("arrived_at").toArrow().to_pylist()


@pytest.fixture(autouse=True)
def merge_in_two_levels(monkeypatch, configure):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    configure("spark.sql.files.maxPartitionBytes", 200_000)


def test_distinct_visitors(spark, data_dir, requests):
    by_period = defaultdict(list)
    for request in requests:
        hour = to_utc_datetime(request["event_time"]).strftime("%Y-%m-%d %H")
        for period in (hour, hour[:10], "*"):
            by_period[period].append(request)

    rows = estimates.approx_distinct_visitors(spark, data_dir).collect()
    assert sorted((row.period, row.requests) for row in rows) == sorted(
        (p, len(r)) for p, r in by_period.items()
    )
    for row in rows:
        click_ips = {
            request["ip"]
            for request in by_period[row.period]
            if request["event_type"] == "click"
        }
        assert row.visitors == pytest.approx(
            len({request["ip"] for request in by_period[row.period]}), rel=0.03
        )
        assert row.clickers == pytest.approx(len(click_ips), rel=0.03)


def test_heavy_hitters(spark, data_dir, requests):
    hourly_totals = Counter(
        request["event_time"] // 3600 * 3600 for request in requests
    )
    exact_counts = Counter(
        (request["event_time"] // 3600 * 3600, dimension, request[dimension])
        for request in requests
        for dimension in ("ip", "url")
        if request[dimension] is not None
    )

    rows = estimates.approx_heavy_hitters(spark, data_dir).collect()
    reported_keys = {row[:3] for row in rows}
    assert len(reported_keys) == len(rows)
    assert {
        key
        for key, count in exact_counts.items()
        if count * 100 >= hourly_totals[key[0]]
    } <= reported_keys
    for row in rows:
        assert row.hour_requests == hourly_totals[row.hour_start]
        assert 0 <= row.requests - exact_counts[row[:3]] <= row.hour_requests / 400


def test_rate_quantiles(spark, data_dir, requests):
    rates_by_hour = defaultdict(list)
    for (_, window), count in Counter(
        (request["ip"], request["event_time"] // 10) for request in requests
    ).items():
        rates_by_hour[window // 360 * 3600].append(count)
    expected = [
        (
            hour,
            permille,
            len(counts),
            sorted(counts)[(len(counts) * permille - 1) // 1000],
        )
        for hour, counts in rates_by_hour.items()
        for permille in (500, 900, 990, 999)
    ]
    assert sorted(estimates.approx_rate_quantiles(spark, data_dir).collect()) == sorted(
        expected
    )


def test_known_bot_screen(spark, data_dir, requests):
    known_ips = {
        row.ip for row in read_table(spark, data_dir, "blocklist_writes").collect()
    }
    rows = estimates.approx_known_bot_screen(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        Counter(request["ip"] for request in requests).items()
    )
    assert all(row.maybe_known is True for row in rows if row.ip in known_ips)
    false_positive_flags = [row.maybe_known for row in rows if row.ip not in known_ips]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 200


@pytest.mark.parametrize("known", [1, 100_000])
def test_stored_bloom_filter_has_bounded_size_and_false_positive_rate(
    spark, tmp_path, known
):
    ips_df = spark.range(known + 100_000).selectExpr(
        "string(id) AS ip", f"id < {known} AS is_known"
    )
    table = SnapshotTable(spark, str(tmp_path), sketches.BLOOM_FILTER)
    table.write(sketches.build_bloom_filter(ips_df.filter("is_known")))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        <= 4 * known + 4096
    )

    mismatches = (
        sketches.probe_bloom_filter(ips_df, table.read())
        .filter("is_known IS DISTINCT FROM maybe_known")
        .collect()
    )
    assert not any(row.is_known for row in mismatches)
    assert len(mismatches) <= 50
