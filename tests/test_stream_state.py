"""Tests for the window, session, notice and click streaming jobs: incremental output, state eviction and recovery."""

import pytest

from botsieve.batch.compaction import compact_tables
from botsieve.plans import replays_sql
from botsieve.plans.detection_sql import WINDOW_COUNTS
from botsieve.plans.replays import stream_window_counts
from botsieve.plans.replays_sql import STREAM_WINDOW_COUNTS_LOWER_BOUND
from botsieve.schemas import BLOCKLIST_WRITES_SCHEMA, WEB_REQUESTS_SCHEMA
from botsieve.sources.feeds import ParquetFeed
from botsieve.sources.playback import TableReplay
from botsieve.sources.tables import read_table
from botsieve.streaming.aggregates import Sessionizer, SlidingDetector, WindowCounter
from botsieve.streaming.clicks import UnviewedClickFinder
from botsieve.streaming.notices import NoticeFeed
from tests.support import (
    MIDNIGHT,
    MicroBatchFeed,
    assert_same_rows,
    to_multiset,
    failing_write,
    hits,
    run_sql,
)


def test_window_counts_are_written_incrementally_and_closed_windows_are_evicted(
    spark, tmp_path
):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    for event_times in ([100, 101], [125], [126], [103], [111]):
        feed.send(
            [hit for second in event_times for hit in hits(1, "a", second, arrival=200)]
        )
    for published in (False, True):
        with failing_write("load=2", published):
            WindowCounter(spark, str(tmp_path / "job")).run(feed)
    job = WindowCounter(spark, str(tmp_path / "job"))
    job.run(feed)

    columns = (f"window_start - {MIDNIGHT}", "requests")
    updates_path = str(tmp_path / "job" / "updates")
    assert_same_rows(
        spark.read.parquet(updates_path).selectExpr(*columns),
        [(100, 2), (120, 1), (120, 2), (110, 1)],
    )
    assert_same_rows(job.latest().selectExpr(*columns), [(100, 2), (120, 2), (110, 1)])
    assert spark.read.load(job.checkpoint, format="statestore").count() == 2

    compact_tables(spark, job.folder)
    assert_same_rows(
        spark.read.parquet(updates_path).selectExpr(*columns),
        [(100, 2), (120, 2), (110, 1)],
    )


def test_streaming_counts_drop_only_late_requests_for_closed_windows(spark, sample_dir):
    streamed_counts, lower_bounds, upper_bounds = (
        {row[:3]: row[3:] for row in to_multiset(rows)}
        for rows in (
            stream_window_counts(spark, sample_dir),
            run_sql(STREAM_WINDOW_COUNTS_LOWER_BOUND, sample_dir),
            run_sql(WINDOW_COUNTS, sample_dir),
        )
    )
    assert lower_bounds.keys() <= streamed_counts.keys() < upper_bounds.keys()
    for window, counts in streamed_counts.items():
        bounds = zip(
            lower_bounds.get(window, (1, 0, 0)),
            counts,
            upper_bounds[window],
            strict=True,
        )
        assert all(low <= count <= high for low, count, high in bounds)
        assert counts[0] == counts[1] + counts[2]


def test_replay_delivers_ordered_micro_batches_and_keeps_only_recent_windows_in_state(
    spark, sample_dir, tmp_path
):
    replay = TableReplay(spark, sample_dir, "web_requests")
    (paths,) = replay.deliveries(1)
    time_ranges = sorted(replay.feed.spans(paths).values())
    boundaries = [
        boundary
        for time_range in time_ranges
        for boundary in (time_range.first, time_range.last)
    ]
    assert len(time_ranges) >= 4 and boundaries == sorted(boundaries)

    job = WindowCounter(spark, str(tmp_path / "job"))
    job.run(replay.feed)
    assert job.updates.last_load() == len(time_ranges) - 1
    state_df = spark.read.load(job.checkpoint, format="statestore")
    assert (
        state_df.selectExpr("min(unix_seconds(key.window.end))").first()[0]
        > time_ranges[-1].first - 60
    )


@pytest.mark.parametrize(
    ("job_class", "result", "sql"),
    [
        (SlidingDetector, SlidingDetector.latest, replays_sql.STREAM_SLIDING_BOTS),
        (Sessionizer, Sessionizer.sessions, replays_sql.STREAM_IP_SESSIONS),
        (
            UnviewedClickFinder,
            UnviewedClickFinder.clicks,
            replays_sql.STREAM_CLICKS_WITHOUT_VIEW,
        ),
    ],
    ids=["sliding", "sessions", "clicks"],
)
def test_files_with_overlapping_time_ranges_are_read_together(
    spark, odd_dir, tmp_path, caplog, job_class, result, sql
):
    read_table(spark, odd_dir, "web_requests").repartition(4).write.parquet(
        str(tmp_path / "feed")
    )
    job = job_class(spark, str(tmp_path / "job"))
    job.run(
        ParquetFeed(spark, str(tmp_path / "feed"), WEB_REQUESTS_SCHEMA, max_files=1)
    )
    assert_same_rows(result(job), run_sql(sql, odd_dir))
    assert "not in order of arrival" in caplog.text


def test_sliding_detector_finds_burst_across_window_boundary_with_worst_case_lateness(
    spark, tmp_path
):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    feed.send(hits(10, "a", -4) + hits(1, "far ahead", 5000, arrival=0))
    SlidingDetector(spark, str(tmp_path / "job")).run(feed)
    for traffic in (
        hits(1, "ahead", 23, arrival=13),
        hits(1, "ahead", 23, arrival=13),
        hits(10, "a", 3, arrival=13),
    ):
        feed.send(traffic)
    job = SlidingDetector(spark, str(tmp_path / "job"))
    job.run(feed)
    assert_same_rows(
        job.latest(), [("a", MIDNIGHT + start, 20, 20, 0) for start in (-6, -4)]
    )


def test_sliding_detector_recovers_from_crash_without_state_store(spark, tmp_path):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    for count, second in ((10, 28), (10, 37), (1, 200), (1, 400), (1, 600), (1, 800)):
        feed.send(hits(count, "a", second))
    with failing_write("updates/load=1"):
        SlidingDetector(spark, str(tmp_path / "job")).run(feed)
    job = SlidingDetector(spark, str(tmp_path / "job"))
    job.run(feed)

    assert_same_rows(job.latest(), [("a", MIDNIGHT + 28, 20, 20, 0)])
    assert not list(tmp_path.glob("job/checkpoint/state/*"))
    assert {path.name for path in tmp_path.glob("job/recent/batch=[2-5]")} == {
        "batch=3",
        "batch=4",
        "batch=5",
    }


def test_out_of_order_request_merges_two_open_sessions(spark, tmp_path):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    job = Sessionizer(spark, str(tmp_path / "job"))
    assert job.sessions().isEmpty()
    feed.send(hits(1, "a", 0) + hits(1, "a", 605, kind=None))
    job.run(feed)
    assert job.finished.read().isEmpty()
    assert job.sessions().count() == 2

    feed.send(hits(1, "a", 600, arrival=610) + hits(1, "b", 2000))
    with failing_write("sessions", published=True):
        job.run(feed)
    job = Sessionizer(spark, str(tmp_path / "job"))
    job.run(feed)
    merged_session = ("a", MIDNIGHT, MIDNIGHT + 605, 3, 2, 1)
    assert_same_rows(job.finished.read(), [merged_session])
    assert_same_rows(
        job.sessions(),
        [merged_session, ("b", MIDNIGHT + 2000, MIDNIGHT + 2000, 1, 1, 0)],
    )


def test_release_notices_are_triggered_by_writes_for_other_ips_and_survive_crash(
    spark, tmp_path
):
    feed = MicroBatchFeed(spark, tmp_path, BLOCKLIST_WRITES_SCHEMA)
    for writes in (
        [("a", 0), ("b", 0), ("clock", 600)],
        [("b", 600), ("clock", 600), ("clock", 601)],
    ):
        feed.add(
            [(ip, None, None, None, None, flagged_at) for ip, flagged_at in writes]
        )
    with failing_write("pending_releases/v1"):
        NoticeFeed(spark, str(tmp_path / "job")).run(feed)
    job = NoticeFeed(spark, str(tmp_path / "job"))
    job.run(feed)

    assert_same_rows(
        job.sent.read(),
        [
            ("a", 0, "block"),
            ("b", 0, "block"),
            ("clock", 600, "block"),
            ("a", 600, "release"),
        ],
    )
    assert_same_rows(
        job.pending.read(), [("b", 1200, "release"), ("clock", 1201, "release")]
    )


def test_clicks_are_buffered_for_late_views_and_expired_views_are_evicted(
    spark, tmp_path
):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    views = [
        ("too old", 0),
        ("just in reach", 0),
        ("just in reach", 1),
        ("many views", 300),
        ("many views", 400),
    ]
    clicks = hits(1, "view to come", 601) + hits(1, "no view", 601, arrival=611)
    feed.send(
        [hit for ip, second in views for hit in hits(1, ip, second, kind="view")]
        + clicks
    )
    job = UnviewedClickFinder(spark, str(tmp_path / "job"))
    job.run(feed)
    assert job.decided.read().isEmpty()
    assert_same_rows(
        job.views.read().drop("url"),
        [("just in reach", MIDNIGHT + 1), ("many views", MIDNIGHT + 400)],
    )

    late_clicks = hits(1, "too old", 601, arrival=611) + hits(
        2, "just in reach", 601, arrival=611
    )
    feed.send(
        hits(1, "view to come", 601, arrival=611, kind="view")
        + late_clicks
        + hits(1, "last", 700)
    )
    with failing_write("recent_views"):
        job.run(feed)
    job.run(feed)
    assert_same_rows(job.decided.read().select("ip"), [("no view",), ("too old",)])
    assert_same_rows(job.clicks().select("ip"), [("no view",), ("too old",), ("last",)])

    feed.send(hits(1, "much later", 5000))
    job.run(feed)
    assert job.views.read().isEmpty()
