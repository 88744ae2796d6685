"""Tests for the log collector, the end-to-end pipeline and the other topic consumers."""

import json
import os

import pyarrow.parquet as pq
import pytest

from botsieve.operators.parsing import TYPED
from botsieve.schemas import (
    OFFSET_COMMITS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
    WEB_REQUESTS_SCHEMA,
)
from botsieve.sources.feeds import ParquetFeed
from botsieve.sources.logs import LogFolder
from botsieve.sources.topics import KafkaTopic
from botsieve.streaming.collector import Collector, Deployment
from botsieve.streaming.consumers import (
    BlocklistMarker,
    RequestLander,
    ResumingConsumer,
)
from botsieve.streaming.detection import Detect, DetectAndMark
from botsieve.streaming.detectors import StatefulDetector
from botsieve.streaming.job import side_by_side
from tests.support import (
    MIDNIGHT,
    MicroBatchFeed,
    arrow_table,
    format_log,
    as_messages,
    assert_same_rows,
    to_multiset,
    failing_write,
    create_df,
    hits,
    to_utc_datetime,
    running_live,
    wait_until,
)


def land(log_dir, file_name, text, mtime_offset_s):
    """Write a log file, set its modification time and atomically move it into the watched directory."""
    log_dir.mkdir(exist_ok=True)
    staging_path = log_dir.parent / file_name
    staging_path.write_text(text, encoding="utf-8")
    os.utime(staging_path, (MIDNIGHT + mtime_offset_s, MIDNIGHT + mtime_offset_s))
    staging_path.rename(log_dir / file_name)


def test_collector_publishes_each_file_once_across_restarts(spark, tmp_path):
    log_dir = tmp_path / "logs"
    land(log_dir, "é 1+1%.json", "[{é},\n\n{a}, \n]", 0)
    Collector(spark, str(tmp_path / "job")).run(LogFolder(spark, str(log_dir)))
    land(log_dir, "long overdue.json", "[]", -30 * 86_400)
    collector = Collector(spark, str(tmp_path / "job"))
    for _ in range(2):
        collector.run(LogFolder(spark, str(log_dir)))

    first_file_rows = [("é 1+1%.json", message) for message in ("{é}", "", "{a}, ", "")]
    assert_same_rows(
        collector.topic.read().select("file_name", "message"),
        [*first_file_rows, ("long overdue.json", "")],
    )


@pytest.mark.parametrize(
    "name",
    ["host[{0}].parquet", "day/{{{0}}}*?.parquet", "partition_no={0}/[a].parquet"],
)
def test_feed_reads_paths_with_glob_characters_once(spark, tmp_path, name):
    messages = [
        as_messages(hits(2, "a", 0), partition=partition) for partition in range(3)
    ]
    for partition, rows in enumerate(messages):
        file = tmp_path / "topic" / name.format(partition)
        table = arrow_table(rows, TOPIC_MESSAGES_SCHEMA)
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.drop_columns("partition_no") if "=" in name else table, file
        )
    feed = ParquetFeed(spark, str(tmp_path / "topic"), TOPIC_MESSAGES_SCHEMA)
    writer = feed.stream().writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    offsets_df = spark.read.parquet(str(tmp_path / "copy")).select(
        "partition_no", "msg_offset"
    )
    assert_same_rows(offsets_df, [row[:2] for rows in messages for row in rows])


def test_log_files_with_glob_characters_in_names_are_published_once(spark, tmp_path):
    file_names = ["web[1].json", "web{2}*?.json", "plain.json"]
    for name in file_names:
        land(tmp_path / "logs", name, "line", 0)
    collector = Collector(spark, str(tmp_path / "job"))
    collector.run(LogFolder(spark, str(tmp_path / "logs")))
    assert_same_rows(
        collector.topic.read().select("file_name"), [(name,) for name in file_names]
    )


def test_pipeline_resumes_after_second_stage_fails(spark, tmp_path):
    log_dir = tmp_path / "logs"

    def restart():
        marker = DetectAndMark(StatefulDetector(spark, str(tmp_path / "marker")))
        pipeline = Deployment(Collector(spark, str(tmp_path / "collector")), marker)
        pipeline.run(LogFolder(spark, str(log_dir)), end_of_input=True)
        return marker.marked.read()

    land(log_dir, "1.json", format_log(hits(12, "a", 0)), 20)
    with failing_write("marked"):
        restart()
    land(log_dir, "2.json", format_log(hits(12, "a", 0)), 30)
    marked_df = restart()
    assert to_multiset(marked_df.select("is_bot")) == {(False,): 12, (True,): 12}
    assert len(to_multiset(marked_df.select("id"))) == 24


def test_live_stages_run_concurrently_and_stop_together(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    lander = RequestLander(spark, str(tmp_path / "lander"))
    pipeline = Deployment(Collector(spark, str(tmp_path / "collector")), lander)
    with running_live(spark, pipeline, LogFolder(spark, str(log_dir))):
        wait_until(lambda: len(spark.streams.active) == 2)
        land(log_dir, "1.json", format_log(hits(3, "a", 0)), 0)
        wait_until(lambda: lander.quarantine.read().count() == 1)
    assert lander.requests.read().count() == 3


def test_lander_routes_every_message_to_requests_or_quarantine(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    topic.send(hits(2, "a", -1) + hits(1, "a", 0) + hits(1, "a", 0, url=None))
    # Synthetic malformed messages: a null payload and invalid UTF-8.
    topic.add(
        [
            (1, 0, to_utc_datetime(MIDNIGHT), None),
            (1, 1, to_utc_datetime(MIDNIGHT), b"\xff"),
        ]
    )
    job = RequestLander(spark, str(tmp_path / "job"))
    with failing_write("quarantine"):
        job.run(topic)
    job.run(topic)

    assert to_multiset(job.requests.read().select("event_date")) == {
        ("2024-10-26",): 2,
        ("2024-10-27",): 1,
    }
    assert (tmp_path / "job" / "requests" / "load=0" / "event_date=2024-10-26").is_dir()
    incomplete_payload = hits(1, "a", 0, url=None)[0].record().encode()
    assert_same_rows(
        job.quarantine.read().select("reason", "payload"),
        [
            ("missing_field", incomplete_payload),
            ("not_json", None),
            ("not_json", b"\xff"),
        ],
    )


def test_job_raises_when_output_exists_without_checkpoint(spark, tmp_path):
    (tmp_path / "job" / "requests" / "load=0").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        RequestLander(spark, str(tmp_path / "job")).run(
            MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
        )


def test_marker_picks_up_blocklist_writes_while_running(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    job = BlocklistMarker(spark, str(tmp_path / "job"), str(tmp_path / "writes"))
    query = job.start(topic, every_s=0)
    try:
        topic.send(hits(1, "a", 5))
        query.processAllAvailable()
        create_df(
            spark, 2 * [("a", MIDNIGHT)], "ip STRING, flagged_at BIGINT"
        ).write.parquet(str(tmp_path / "writes"))
        topic.send(hits(1, "a", 6, arrival=599.9) + hits(1, "a", 7, arrival=600))
        query.processAllAvailable()
    finally:
        query.stop()
    marks_df = job.marked.read().selectExpr(f"event_time - {MIDNIGHT}", "is_bot")
    assert_same_rows(marks_df, [(5, False), (6, True), (7, False)])


def test_second_restart_from_committed_offsets_reads_only_new_messages(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    traffic = [hit for second in (0, 10, 20, 30) for hit in hits(1, "a", second)]
    topic.add(
        as_messages(traffic, 100, partition=0) + as_messages(traffic, 200, partition=1)
    )
    commits = [
        ("group", 0, 103, to_utc_datetime(MIDNIGHT + 15)),
        ("group", 0, 102, to_utc_datetime(MIDNIGHT + 20)),
    ]

    first_consumer = ResumingConsumer(
        spark,
        str(tmp_path / "first"),
        "group",
        create_df(spark, commits, OFFSET_COMMITS_SCHEMA),
    )
    with failing_write("commits"):
        first_consumer.run(topic)
    first_consumer.run(topic)
    assert_same_rows(
        first_consumer.requests.read().select("msg_offset"), [(102,), (103,), (203,)]
    )
    assert_same_rows(
        first_consumer.positions().select("partition_no", "next_offset"),
        [(0, 104), (1, 204)],
    )

    topic.add(as_messages(hits(1, "a", 40), 204, partition=1))
    second_consumer = ResumingConsumer(
        spark, str(tmp_path / "second"), "group", first_consumer.positions()
    )
    second_consumer.run(topic)
    assert_same_rows(second_consumer.requests.read().select("msg_offset"), [(204,)])


def test_restart_preserves_starting_offset_of_uncommitted_partition(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    commits_df = create_df(
        spark, [("group", 0, 0, to_utc_datetime(MIDNIGHT + 20))], OFFSET_COMMITS_SCHEMA
    )
    for partition, event_times in [(0, [100]), (1, [20, 100, 101])]:
        topic.add(
            as_messages(
                [hit for second in event_times for hit in hits(1, "a", second)],
                partition=partition,
            )
        )
        job = ResumingConsumer(spark, str(tmp_path / "job"), "group", commits_df)
        job.run(topic)
    assert_same_rows(
        job.requests.read().select("partition_no", "msg_offset"),
        [(0, 0), (1, 1), (1, 2)],
    )


def test_consumer_group_without_commits_starts_from_latest_offsets(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    commits_df = create_df(
        spark,
        [("another group", 0, 0, to_utc_datetime(MIDNIGHT))],
        OFFSET_COMMITS_SCHEMA,
    )
    existing_messages = as_messages(hits(2, "a", 50))
    new_messages = as_messages(hits(1, "a", 50), first_offset=2) + as_messages(
        hits(1, "a", 0), first_offset=7, partition=1
    )
    for messages in (existing_messages, new_messages):
        topic.add(messages)
        job = ResumingConsumer(spark, str(tmp_path / "job"), "group", commits_df)
        job.run(topic)
    assert_same_rows(
        job.requests.read().select("partition_no", "msg_offset"), [(0, 2), (1, 7)]
    )


def test_starting_offsets_are_pushed_down_to_scan_and_passed_to_kafka(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    topic.send(hits(3, "a", 0))
    commits_df = create_df(
        spark, [("group", 0, 2, to_utc_datetime(MIDNIGHT))], OFFSET_COMMITS_SCHEMA
    )
    query = ResumingConsumer(spark, str(tmp_path / "job"), "group", commits_df).start(
        topic
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert (
        "PushedFilters: [Or(And(EqualTo(partition_no,0),GreaterThanOrEqual(msg_offset,2))"
        in plan
    )

    kafka = KafkaTopic(
        spark, "broker.invalid:9092", "requests", partitions=3
    ).starting_at({1: 500}, 0)
    assert json.loads(kafka.options["startingOffsets"]) == {
        "requests": {"0": -1, "1": 500, "2": -1}
    }


def test_standalone_marker_waits_for_detector_and_flags_detected_bots(spark, tmp_path):
    (tmp_path / "other").mkdir()
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    request_feed = MicroBatchFeed(spark, tmp_path / "other", WEB_REQUESTS_SCHEMA)
    blocklist_path = str(tmp_path / "blocklist")
    detection_job = Detect(
        StatefulDetector(spark, str(tmp_path / "detection"), store=blocklist_path)
    )

    def create_marker():
        return BlocklistMarker(
            spark, str(tmp_path / "marking"), blocklist_path, parser=TYPED
        )

    request_feed.send(
        [hit for second in (9, 10, 609, 610) for hit in hits(1, "a", second)]
    )
    with side_by_side([(detection_job, topic)], every_s=0) as (detection_query,):
        create_marker().run(request_feed)
        assert create_marker().marked.read().isEmpty()

        topic.send(hits(20, "a", 19) + hits(1, "clock", 700))
        detection_query.processAllAvailable()
        with failing_write("marked"):
            create_marker().run(request_feed)
        create_marker().run(request_feed)
    marks_df = (
        create_marker().marked.read().selectExpr(f"event_time - {MIDNIGHT}", "is_bot")
    )
    assert_same_rows(marks_df, [(9, False), (10, True), (609, True), (610, False)])
