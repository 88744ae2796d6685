"""Tests for the command-line interface."""

from unittest import mock

import pytest

from botsieve import cli
from botsieve.plans.catalog import QUERIES
from botsieve.rule import Rule
from botsieve.streaming.detectors import PerBatchDetector
from botsieve.streaming.job import StreamJob
from tests.support import format_log, to_multiset, hits


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_applies_rule_overrides_and_writes_output(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "bot_windows",
            odd_dir,
            "--threshold",
            "21",
            "--no-inclusive",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert (
        min(row.requests for row in spark.read.parquet(str(tmp_path / "out")).collect())
        == 22
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query parse_log_lines data --threshold 5", "takes no rule"),
        ("query bot_windows data --work-dir work", "takes no work_dir"),
        ("query bot_windows data --window-s 0", "window_s must be"),
        ("land topic job --dump --kafka broker.invalid:9092", "exclude each other"),
        ("land topic job --every -1", "must not be negative"),
        ("detect topic job --every 1 --end-of-input", "exclude each other"),
        ("detect topic job --per-batch --redis bots", "exclude each other"),
        ("land topic job --max-files 0", "at least 1"),
        ("compact nowhere", "holds no table"),
        ("query bot_windows nowhere", "nowhere/web_requests.parquet"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_rate_limits_and_connector_options_are_passed_to_source():
    with mock.patch.object(StreamJob, "run") as mock_run:
        cli.main("sessions feed job --max-files 5".split())
        cli.main(
            "land topic job --kafka broker.invalid:9092 --kafka-option maxOffsetsPerTrigger 9".split()
        )
    feed, topic = (call.args[0] for call in mock_run.call_args_list)
    assert (feed.max_files, topic.options["maxOffsetsPerTrigger"]) == (5, "9")


def test_deploy_marks_requests_from_log_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "1.json").write_text(
        format_log(hits(3, "bot", 0) + hits(2, "person", 0))
    )
    cli.main(
        [
            "deploy",
            str(tmp_path / "logs"),
            str(tmp_path / "job"),
            "--threshold",
            "3",
            "--end-of-input",
        ]
    )
    marked_df = spark.read.parquet(str(tmp_path / "job" / "marked"))
    assert to_multiset(marked_df.select("ip", "is_bot")) == {
        ("bot", True): 3,
        ("person", False): 2,
    }


def test_mark_reads_store_written_by_detect(spark, tmp_path, capsys):
    log_dir, topic_dir, store_dir, marker_dir = (
        str(tmp_path / name) for name in ("logs", "topic", "store", "marker")
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "1.json").write_text(
        format_log(hits(25, "10.0.0.1", 0) + hits(2, "10.0.0.2", 0))
    )
    cli.main(["collect", log_dir, topic_dir, str(tmp_path / "collector")])
    cli.main(
        [
            "detect",
            topic_dir,
            str(tmp_path / "detector"),
            "--store",
            store_dir,
            "--max-files",
            "1",
            "--end-of-input",
        ]
    )
    cli.main(["mark", topic_dir, marker_dir, store_dir])
    cli.main(["compact", marker_dir])
    marked_df = spark.read.parquet(f"{marker_dir}/marked")
    assert to_multiset(marked_df.select("ip", "is_bot")) == {
        ("10.0.0.1", True): 25,
        ("10.0.0.2", False): 2,
    }

    cli.main(["bots", store_dir])
    assert "10.0.0.1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "job", "source", "rule"),
    [
        ("collect logs topic job --archive", "Collector", "LogArchive", None),
        ("detect-and-mark topic job --dump", "DetectAndMark", "ParquetFeed", Rule()),
        (
            "detect-and-mark topic job --per-batch",
            "DetectAndMark",
            "FolderTopic",
            Rule(inclusive=False),
        ),
        (
            "detect topic job --kafka broker.invalid:9092",
            "Detect",
            "KafkaTopic",
            Rule(),
        ),
        ("detect topic job --per-batch --inclusive", "Detect", "FolderTopic", Rule()),
        (
            "mark topic job writes --ttl-s 60 --cassandra a b",
            "BlocklistMarker",
            "FolderTopic",
            Rule(ttl_s=60),
        ),
        ("land topic job", "RequestLander", "FolderTopic", None),
        (
            "resume topic job {data}/offset_commits.parquet group",
            "ResumingConsumer",
            "FolderTopic",
            None,
        ),
        (
            "count feed job --watermark-s 0",
            "WindowCounter",
            "ParquetFeed",
            Rule(watermark_s=0),
        ),
        ("alerts feed job --batch-s 5", "AlertLogger", "ParquetFeed", Rule(batch_s=5)),
        ("sliding feed job", "SlidingDetector", "ParquetFeed", Rule()),
        ("sessions feed job", "Sessionizer", "ParquetFeed", None),
        ("unviewed-clicks feed job", "UnviewedClickFinder", "ParquetFeed", None),
        ("notices feed job", "NoticeFeed", "ParquetFeed", None),
        ("score feed job model", "MinuteScorer", "ParquetFeed", None),
    ],
)
def test_streaming_command_runs_expected_job(empty_dir, arguments, job, source, rule):
    with mock.patch.object(StreamJob, "run", autospec=True) as mock_run:
        cli.main([*arguments.format(data=empty_dir).split(), "--every", "10"])
    actual_job, actual_source, every_s = mock_run.call_args.args
    assert (type(actual_job).__name__, type(actual_source).__name__, every_s) == (
        job,
        source,
        10,
    )
    assert getattr(actual_job, "rule", None) == rule
    assert isinstance(getattr(actual_job, "detector", None), PerBatchDetector) == (
        "--per-batch" in arguments
    )
