"""Tests for the processing-time service and its external connectors.

No Kafka, Redis or Cassandra instance runs here. Each connector's format is replaced with Parquet, so the tests verify
the columns and options passed to the connector but not the external system itself.
"""

from collections import Counter
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from botsieve.plans.replays import live_service_marking
from botsieve.rule import DEFAULT_RULE
from botsieve.schemas import TOPIC_MESSAGES_SCHEMA
from botsieve.sources.blocklists import RedisBlocklist
from botsieve.sources.logs import LogFolder
from botsieve.sources.sinks import CassandraSink
from botsieve.sources.tables import read_table
from botsieve.sources.topics import KafkaTopic
from botsieve.streaming.collector import Collector
from botsieve.streaming.live import LiveService
from tests.brute_force import parse_by_position
from tests.support import (
    MIDNIGHT,
    MicroBatchFeed,
    as_messages,
    assert_same_rows,
    to_multiset,
    hits,
)

SERVERS = "broker.invalid:9092"
KAFKA_RECORDS_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


def spy_on(target, method_name):
    return mock.patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def test_blocklist_writes_and_expiry_use_processing_time(spark, tmp_path):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    traffic_by_time = {
        1000: hits(12, "a", 0),
        1010: hits(8, "a", 1),
        1609: hits(1, "a", 50),
        1610: hits(1, "a", 51),
    }
    for now, traffic in traffic_by_time.items():
        topic.send(traffic)
        service = LiveService(
            spark, str(tmp_path / "job"), clock=mock.Mock(return_value=now)
        )
        service.run(topic)

    marked_df = service.marked.read().selectExpr(f"event_time - {MIDNIGHT}", "is_bot")
    assert to_multiset(marked_df) == {
        (0, False): 12,
        (1, True): 8,
        (50, True): 1,
        (51, False): 1,
    }
    assert_same_rows(service.blocklist.read(), [("a", MIDNIGHT, 20, 20, 0, 1010, 1610)])


def test_both_queries_run_concurrently_while_entries_are_added_and_expire(
    spark, tmp_path
):
    topic = MicroBatchFeed(spark, tmp_path, TOPIC_MESSAGES_SCHEMA)
    clock = mock.Mock(return_value=0)
    service = LiveService(spark, str(tmp_path / "job"), clock=clock)
    traffic_by_time = {
        1000: hits(20, "a", 0),
        1599: hits(1, "a", 1) + hits(20, "b", 11),
        2199: hits(1, "a", 22),
    }
    with service.working_off(topic) as process_available:
        for now, traffic in traffic_by_time.items():
            clock.return_value = now
            topic.send(traffic)
            process_available()
            assert len(spark.streams.active) == 2
    marked_df = service.marked.read().selectExpr(f"event_time - {MIDNIGHT}", "is_bot")
    assert to_multiset(marked_df) == {
        (0, True): 20,
        (1, True): 1,
        (11, True): 20,
        (22, False): 1,
    }


def test_replay_writes_each_request_once_and_flags_only_ips_with_bursts(spark, odd_dir):
    messages = (
        read_table(spark, odd_dir, "topic_messages")
        .select("payload")
        .dropna()
        .collect()
    )
    requests = list(
        filter(
            None,
            (
                parse_by_position(payload.decode(errors="replace"))
                for (payload,) in messages
            ),
        )
    )
    window_counts = Counter((ip, event_time // 10) for ip, event_time, _, _ in requests)
    burst_ips = {ip for (ip, _), count in window_counts.items() if count >= 20}

    marked_df = live_service_marking(spark, odd_dir)
    assert_same_rows(marked_df.drop("id", "is_bot"), requests)
    assert len(to_multiset(marked_df.select("id"))) == len(requests)
    assert set() < {row.ip for row in marked_df.filter("is_bot").collect()} <= burst_ips


def test_service_uses_kafka_redis_and_cassandra_connectors(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.streaming.schemaInference", "true")
    for connector in (KafkaTopic, RedisBlocklist, CassandraSink):
        monkeypatch.setattr(connector, "FORMAT", "parquet")
    broker = MicroBatchFeed(spark, tmp_path, KAFKA_RECORDS_SCHEMA)
    broker.add(
        as_messages(
            hits(20, "bot", 0) + hits(1, "person", 0), first_offset=500, partition=3
        )
    )
    service = LiveService(
        spark,
        str(tmp_path / "job"),
        blocklist=RedisBlocklist(
            spark, "blocked", DEFAULT_RULE, {"path": str(tmp_path / "cache")}
        ),
        sink=CassandraSink(
            spark, "traffic", "requests", {"path": str(tmp_path / "database")}
        ),
    )
    with spy_on(DataStreamReader, "load") as load_spy, spy_on(
        DataFrameWriter, "save"
    ) as save_spy:
        service.run(KafkaTopic(spark, SERVERS, "requests", {"path": broker.path}))

    kafka_options = {
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "requests",
        "startingOffsets": "latest",
    }
    assert kafka_options.items() <= load_spy.call_args.kwargs.items()
    redis_options, cassandra_options = (
        call.kwargs.items() for call in save_spy.call_args_list
    )
    assert {
        "table": "blocked",
        "key.column": "ip",
        "ttl": 600,
        "mode": "append",
    }.items() <= redis_options
    assert {
        "keyspace": "traffic",
        "table": "requests",
        "mode": "append",
    }.items() <= cassandra_options
    window = "[2024-10-27 00:00:00.0,2024-10-27 00:00:10.0]"
    assert_same_rows(service.blocklist.listed(now=0), [("bot", window, 0, 20, 20)])
    assert_same_rows(
        service.marked.read().select("id", "is_bot"),
        [(f"3:{500 + n}", n < 20) for n in range(21)],
    )


def test_collector_publishes_only_value_column_to_kafka(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "FORMAT", "parquet")
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "1.json").write_text("[{a},\n]")
    topic = KafkaTopic(spark, SERVERS, "requests", {"path": str(tmp_path / "broker")})
    Collector(spark, str(tmp_path / "job"), topic).run(
        LogFolder(spark, str(tmp_path / "logs"))
    )

    published_df = spark.read.parquet(str(tmp_path / "broker"))
    assert published_df.columns == ["value"]
    assert_same_rows(published_df, [("{a}",), ("",)])
