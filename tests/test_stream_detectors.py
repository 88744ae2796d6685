"""Tests for both streaming detectors: arbitrary micro-batch boundaries, restarts and crashes between writes."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from botsieve.plans.replays_sql import STREAM_DETECT_AND_MARK
from botsieve.rule import Rule
from botsieve.schemas import TOPIC_MESSAGES_SCHEMA, WEB_REQUESTS_SCHEMA
from botsieve.sources.blocklists import StoredBotSet
from botsieve.sources.feeds import ParquetFeed
from botsieve.sources.tables import table_path
from botsieve.streaming.arrivals import Patience
from botsieve.streaming.detection import AlertLogger, Detect, DetectAndMark
from botsieve.streaming.detectors import PerBatchDetector, StatefulDetector
from tests import brute_force
from tests.odd_tables import make_edge_case_traffic
from tests.support import (
    MIDNIGHT,
    MicroBatchFeed,
    as_messages,
    assert_same_rows,
    to_multiset,
    failing_write,
    hits,
    run_sql,
    running_live,
    count_spark_jobs,
    wait_until,
)


@pytest.mark.parametrize(
    ("detector_class", "expected_marks"),
    [
        (StatefulDetector, brute_force.marks_of_stateful_detector),
        (PerBatchDetector, brute_force.marks_of_per_batch_detector),
    ],
)
def test_marks_match_brute_force_when_burst_spans_micro_batches(
    spark, tmp_path, detector_class, expected_marks
):
    rule = Rule(threshold=15, window_s=7, watermark_s=4, ttl_s=300, batch_s=5)
    traffic = [
        hit
        for hit in brute_force.filter_valid_requests(make_edge_case_traffic(seed=9))
        if None not in hit
    ]
    split_indices = [
        next(i for i, hit in enumerate(traffic) if (hit.ip, hit.time) == burst) + 10
        for burst in [("10.1.0.21", MIDNIGHT - 297), ("2001:db8::7", MIDNIGHT + 41)]
    ]
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    for start, end in zip([0, *split_indices], [*split_indices, None], strict=True):
        topic.send(traffic[start:end])

    job = DetectAndMark(
        detector_class(spark, str(tmp_path / "job"), rule), parser="json"
    )
    job.run(topic, end_of_input=True)
    assert_same_rows(
        job.marked.read().select("ip", "event_time", "is_bot"),
        expected_marks(traffic, rule),
    )


def test_detect_and_mark_recovers_from_crash_before_each_write(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)

    def restart():
        job = DetectAndMark(StatefulDetector(spark, str(tmp_path / "job")))
        job.run(topic, end_of_input=True)
        return job

    topic.send(hits(12, "slow", 0) + hits(20, "quick", 0))
    first_run_rows = to_multiset(restart().marked.read())
    topic.send(
        hits(8, "slow", 1, arrival=10) + hits(1, "quick", 595) + hits(1, "quick", 600)
    )
    for write_target in ("progress", "open_windows", "blocklist/until", "marked"):
        with failing_write(write_target):
            restart()
    job = restart()

    assert first_run_rows <= to_multiset(job.marked.read())
    assert to_multiset(
        job.marked.read().selectExpr("ip", f"event_time - {MIDNIGHT}", "is_bot")
    ) == {
        ("slow", 0, False): 12,
        ("slow", 1, True): 8,
        ("quick", 0, True): 20,
        ("quick", 595, True): 1,
        ("quick", 600, False): 1,
    }
    assert_same_rows(
        job.detector.blocklist.listed(MIDNIGHT + 600).select("ip", "requests"),
        [("slow", 20)],
    )


def test_closed_windows_and_expired_entries_are_evicted_from_state(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    topic.send(
        hits(20, "old", 0)
        + hits(1, "closed", 979)
        + hits(19, "open", 980)
        + hits(1, "clock", 999)
    )
    topic.send(
        hits(30, "closed", 979, arrival=1000) + hits(1, "open", 981, arrival=1000)
    )
    detector = StatefulDetector(spark, str(tmp_path / "job"))
    Detect(detector).run(topic, end_of_input=True)

    assert_same_rows(
        detector.windows.read().select("ip", "requests"), [("open", 20), ("clock", 1)]
    )
    assert_same_rows(
        detector.blocklist.listed(MIDNIGHT + 1000).select("ip"), [("open",)]
    )
    assert not detector.blocklist.writes.read(live_at=MIDNIGHT + 1800).inputFiles()
    blocklist_history_df = detector.blocklist.read().select("ip", "flagged_at")
    assert_same_rows(
        blocklist_history_df, [("old", MIDNIGHT), ("open", MIDNIGHT + 1000)]
    )


def test_crash_while_flushing_buffered_batch_causes_no_loss_or_duplicates(
    spark, tmp_path
):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    feed.send(hits(20, "a", 0))
    with failing_write("alerts"):
        AlertLogger(spark, str(tmp_path / "job")).run(feed, end_of_input=True)
    feed.send(hits(1, "a", 1, arrival=10))
    job = AlertLogger(spark, str(tmp_path / "job"))
    job.run(feed, end_of_input=True)

    alerts_df = job.log.read().select("batch_start", "requests", "is_first")
    assert_same_rows(alerts_df, [(MIDNIGHT, 20, True), (MIDNIGHT + 10, 21, False)])


@pytest.mark.parametrize("detector_class", [StatefulDetector, PerBatchDetector])
def test_mid_batch_restart_does_not_change_results(spark, tmp_path, detector_class):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)

    def restart(traffic):
        topic.send(traffic)
        job = DetectAndMark(detector_class(spark, str(tmp_path / "job")))
        job.run(topic)
        return to_multiset(job.marked.read().select("ip", "is_bot"))

    assert not restart(hits(12, "a", 0))
    assert restart(hits(12, "a", 1) + hits(1, "next batch", 10)) == {("a", True): 24}


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_max_files_does_not_change_results_with_one_file_per_partition(
    spark, sample_dir, tmp_path, max_files
):
    messages = pq.read_table(table_path(sample_dir, "topic_messages"))
    (tmp_path / "topic").mkdir()
    for partition in messages["partition_no"].unique().to_pylist():
        file = tmp_path / "topic" / f"partition {partition} 100%.parquet"
        pq.write_table(messages.filter(pc.field("partition_no") == partition), file)
        os.utime(file, (MIDNIGHT, MIDNIGHT))
    job = DetectAndMark(StatefulDetector(spark, str(tmp_path / "job")))
    job.run(
        ParquetFeed(spark, str(tmp_path / "topic"), TOPIC_MESSAGES_SCHEMA, max_files),
        end_of_input=True,
    )
    assert_same_rows(job.marked.read(), run_sql(STREAM_DETECT_AND_MARK, sample_dir))
    assert job.progress.stragglers == 0 and not list(
        (tmp_path / "job" / "held").iterdir()
    )


def test_job_waits_for_lagging_partition_until_max_lag_then_reports_late_requests(
    spark, tmp_path, caplog
):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    job = DetectAndMark(
        StatefulDetector(spark, str(tmp_path / "job")), patience=Patience(max_lag_s=100)
    )
    topic.add(
        as_messages(hits(12, "a", 0) + hits(1, "b", 100))
        + as_messages(hits(1, "a", 0), partition=1)
    )
    job.run(topic)
    assert job.marked.read().isEmpty()

    topic.add(as_messages(hits(7, "a", 5), first_offset=1, partition=1))
    topic.add(as_messages(hits(1, "b", 110), first_offset=13))
    job.run(topic)
    assert to_multiset(job.marked.read().select("ip", "is_bot")) == {
        ("a", True): 20,
        ("b", False): 1,
    }

    topic.add(as_messages(hits(2, "straggler", 50), first_offset=8, partition=1))
    job.run(topic)
    assert (
        job.marked.read().filter("ip = 'straggler'").count()
        == job.progress.stragglers
        == 2
    )
    assert "2 requests arrived for batches that were decided already" in caplog.text


@pytest.mark.parametrize("detector_class", [StatefulDetector, PerBatchDetector])
def test_trigger_runs_few_spark_jobs_and_does_not_rewrite_entries(
    spark, tmp_path, detector_class
):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    job = DetectAndMark(
        detector_class(spark, str(tmp_path / "job"), store=str(tmp_path / "store"))
    )
    topic.send(hits(21, "a", 0) + hits(21, "b", 10))
    job.run(topic)
    topic.send(hits(1, "c", 20))
    initial_job_count = count_spark_jobs(spark)
    job.run(topic)
    assert count_spark_jobs(spark) - initial_job_count <= 14

    job.run(topic, end_of_input=True)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "store")).select("ip", "load"),
        [("a", 0), ("b", 1)],
    )
    assert not list((tmp_path / "store").rglob("load=2"))
    with pytest.raises(RuntimeError, match="repeat the numbers"):
        Detect(
            detector_class(
                spark, str(tmp_path / "second job"), store=str(tmp_path / "store")
            )
        ).run(topic)


def test_live_job_flushes_last_batch_after_idle_timeout(spark, tmp_path):
    feed = MicroBatchFeed(spark, tmp_path, WEB_REQUESTS_SCHEMA)
    job = AlertLogger(spark, str(tmp_path / "job"), Rule(batch_s=1), Patience(idle_s=2))
    with running_live(spark, job, feed):
        feed.send(hits(20, "a", 0))
        wait_until(lambda: job.log.has_load(0))
    assert_same_rows(job.log.read().select("ip", "requests"), [("a", 20)])


def test_bot_set_survives_crash_and_only_bots_refresh_its_ttl(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredBotSet, "STEPS_PER_SNAPSHOT", 2)
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)

    def restart():
        detector = PerBatchDetector(spark, str(tmp_path / "job"))
        Detect(detector).run(topic, end_of_input=True)
        return detector.bot_set

    topic.send(hits(21, "a", 0) + hits(21, "b", 590) + hits(12, "split", 600))
    topic.send(
        hits(12, "split", 601, arrival=610)
        + hits(21, "c", 1180)
        + hits(20, "at the limit", 1700)
    )
    with failing_write("bot_set/_members"):
        restart()
    expected_members = [(MIDNIGHT + 1780, ip) for ip in "abc"]
    active_df = restart().listed(MIDNIGHT + 1779)
    assert_same_rows(active_df.drop("summary"), expected_members)
    assert all("/_members/" in file for file in active_df.inputFiles())

    topic.send(hits(1, "a", 1780))
    bot_set = restart()
    assert bot_set.listed(MIDNIGHT + 1780).isEmpty()
    assert_same_rows(bot_set.read().drop("summary"), expected_members)
