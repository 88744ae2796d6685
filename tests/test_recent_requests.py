"""Tests for live detection over recent micro-batches: window counts, retention and crash recovery."""

import random
from unittest import mock

import pytest

from botsieve.folders import Folder
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import TOPIC_MESSAGES_SCHEMA, WEB_REQUESTS_SCHEMA
from botsieve.sources.feeds import ParquetFeed
from botsieve.streaming.aggregates import WindowCounter, running_window_counts
from botsieve.streaming.live import LiveService
from botsieve.streaming.recent import RecentRequests
from tests.support import (
    MicroBatchFeed,
    assert_same_rows,
    failing_write,
    hits,
    create_requests_df,
)


def window_counts(requests, more):
    return running_window_counts(requests, DEFAULT_RULE, more)


def test_live_detection_matches_stateful_counts_without_state_store(spark, tmp_path):
    rng, rule = random.Random(0), Rule(threshold=1)
    (tmp_path / "typed").mkdir()
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    feed = MicroBatchFeed(spark, tmp_path / "typed", WEB_REQUESTS_SCHEMA)
    for latest in (30, 59, None, 60, 500, 70, 80, 505):
        event_times = (
            []
            if latest is None
            else [latest, *(latest - rng.randrange(60) for _ in range(40))]
        )
        traffic = [
            hit
            for ts in event_times
            for hit in hits(
                1, rng.choice("ab"), ts, 600, kind=rng.choice(["click", "x"])
            )
        ]
        topic.send(traffic)
        feed.send(traffic)

    def run_detector():
        service = LiveService(spark, str(tmp_path / "live"), rule, clock=lambda: 0)
        service.detector.run(topic)
        return service.blocklist.writes.read()

    for published in (False, True):
        with failing_write("batch=3", published):
            run_detector()
    counter = WindowCounter(spark, str(tmp_path / "counter"), rule)
    counter.run(feed)
    columns = ("ip", "window_start", "requests", "clicks", "transitions")
    assert_same_rows(
        run_detector().select(*columns),
        spark.read.parquet(counter.updates.folder.path).select(*columns),
    )
    assert not list(tmp_path.glob("live/detector/checkpoint/state/*"))


def test_expired_micro_batches_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path
):
    first_run, second_run = (
        RecentRequests(spark, str(tmp_path), window_s=10, watermark_s=10)
        for _ in range(2)
    )
    for batch_id in range(6):
        requests_df = create_requests_df(spark, hits(2, "a", 100 * batch_id))
        updates_df = (second_run if batch_id else first_run).update(
            requests_df, batch_id, window_counts
        )
        assert_same_rows(updates_df.select("requests"), [(2,)])
    assert {path.name for path in tmp_path.glob("batch=*")} == {
        "batch=0",
        "batch=3",
        "batch=4",
        "batch=5",
    }
    assert not any("batch=0" in path for path in updates_df.inputFiles())


def test_update_raises_when_previous_micro_batch_is_missing(spark, tmp_path):
    recent_requests = RecentRequests(spark, str(tmp_path), window_s=10, watermark_s=10)
    with pytest.raises(RuntimeError, match="batch=4 is missing"):
        recent_requests.update(
            create_requests_df(spark, hits(1, "a", 0)), 5, window_counts
        )


def test_files_published_together_become_visible_atomically(spark, tmp_path):
    feed = ParquetFeed(spark, str(tmp_path), WEB_REQUESTS_SCHEMA)
    files = feed.prepare(
        create_requests_df(
            spark, [hit for second in range(30) for hit in hits(1, "a", second)]
        ),
        3,
    )
    original_move_to = Folder.move_to
    visible_file_counts = set()

    def move_and_record_file_count(folder, target):
        original_move_to(folder, target)
        visible_file_counts.add(len(feed.listing()))

    with mock.patch.object(Folder, "move_to", move_and_record_file_count):
        feed.publish_together(files)
    assert visible_file_counts == {0, 3}
