"""Find bots in web request logs: run a query over stored tables, or start a streaming job."""

import inspect
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from botsieve import schemas
from botsieve.batch import marked
from botsieve.batch.compaction import compact_tables
from botsieve.operators.parsing import TYPED
from botsieve.plans.catalog import QUERIES
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from botsieve.session import build_session, default_settings, get_local_settings
from botsieve.sources.blocklists import RedisBlocklist, StoredBlocklist, StoredBotSet
from botsieve.sources.feeds import ParquetFeed, Source
from botsieve.sources.logs import LogArchive, LogFolder
from botsieve.sources.sinks import CassandraSink
from botsieve.sources.tables import read_labels, read_table
from botsieve.sources.topics import FolderTopic, KafkaTopic
from botsieve.streaming.aggregates import Sessionizer, SlidingDetector, WindowCounter
from botsieve.streaming.arrivals import ArrivalBatchJob, Patience
from botsieve.streaming.clicks import UnviewedClickFinder
from botsieve.streaming.collector import Collector, Deployment
from botsieve.streaming.consumers import (
    BlocklistMarker,
    RequestLander,
    ResumingConsumer,
)
from botsieve.streaming.detection import AlertLogger, Detect, DetectAndMark
from botsieve.streaming.detectors import Detector, PerBatchDetector, StatefulDetector
from botsieve.streaming.live import LiveService
from botsieve.streaming.notices import NoticeFeed
from botsieve.streaming.scoring import MinuteScorer, train_minute_model

ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query; see the list command",
    },
    "data_dir": {"help": "the folder of input tables"},
    "logs": {"help": "the folder of log files"},
    "topic": {"help": "a collector's topic folder, or the topic's name with --kafka"},
    "feed": {"help": "a folder that receives Parquet files in order of arrival"},
    "job_dir": {
        "help": "the folder for the job's checkpoint and tables; give the same one to resume"
    },
    "output": {"help": "the folder of the resulting table"},
    "blocklist": {
        "help": "a detector's store, or any Parquet table of blocklist writes"
    },
    "store": {"help": "the folder to which a detector publishes its bots"},
    "tables": {"help": "the folder of a stopped job, or of one of its tables"},
    "commits": {"help": "a Parquet table of offset commits"},
    "group": {"help": "the consumer group"},
    "model": {"help": "the folder of the model"},
    "--out": {
        "help": "write the result as Parquet to this new folder, instead of showing its first rows"
    },
    "--work-dir": {
        "help": "keep the query's stored tables here, instead of in scratch space"
    },
    "--archive": {
        "action": "store_true",
        "help": "the logs are kept as log=<microseconds>_<name>/",
    },
    "--kafka": {"metavar": "SERVERS", "help": "the topic is on these Kafka brokers"},
    "--kafka-option": {
        "nargs": 2,
        "action": "append",
        "metavar": ("KEY", "VALUE"),
        "help": "a connector option",
    },
    "--dump": {
        "action": "store_true",
        "help": "the topic is a folder of dumped messages in Parquet",
    },
    "--typed": {
        "action": "store_true",
        "help": "read a folder of typed requests in Parquet instead of a topic",
    },
    "--partitions": {
        "type": int,
        "metavar": "N",
        "help": "how many partitions the Kafka topic has",
    },
    "--store": {
        "help": "publish the bots to this folder, instead of one in job_dir; one detector per store"
    },
    "--at": {
        "type": int,
        "metavar": "SECOND",
        "help": "the epoch second to ask about; by default now",
    },
    "--parser": {
        "choices": ["positional", "json"],
        "default": "positional",
        "help": "how messages are read",
    },
    "--redis": {
        "metavar": "TABLE",
        "help": "publish the blocklist to Redis, under this key prefix",
    },
    "--cassandra": {
        "nargs": 2,
        "metavar": ("KEYSPACE", "TABLE"),
        "help": "store marked requests in Cassandra",
    },
    "--per-batch": {
        "action": "store_true",
        "help": "use the per-batch detector instead of the stateful one",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running; without this the job catches up and ends",
    },
    "--max-files": {
        "type": int,
        "metavar": "N",
        "help": "the most input files per micro-batch",
    },
    "--end-of-input": {
        "action": "store_true",
        "help": "no more input will come, so decide the newest requests too",
    },
    "--max-lag-s": {
        "type": int,
        "help": "stop waiting for a silent partition once the others are this far ahead",
    },
    "--idle-s": {
        "type": int,
        "help": "with --every: decide the newest requests after so long without input",
    },
    "--threshold": {"type": int, "help": "the request limit per window"},
    "--window-s": {"type": int, "help": "the length of a window"},
    "--watermark-s": {"type": int, "help": "how long to wait for late requests"},
    "--ttl-s": {"type": int, "help": "how long a detection blocks"},
    "--batch-s": {"type": int, "help": "the length of an arrival batch"},
    "--inclusive": {
        "action": BooleanOptionalAction,
        "help": "whether reaching the limit is enough",
    },
}
RULE = tuple(f"--{field.name.replace('_', '-')}" for field in fields(Rule))
JOB = ("job_dir", "--every", "--max-files")
KAFKA = ("--kafka", "--kafka-option")
ON_TOPIC = ("topic", *JOB, *KAFKA, "--dump")
ON_FEED = ("feed", *JOB)
BY_BATCH = ("--end-of-input", "--max-lag-s", "--idle-s", *RULE)
DETECTOR = ("--per-batch", "--store", "--redis", "--parser", *BY_BATCH)

Action = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Action, tuple[str, ...]] = {}


class UsageError(Exception):
    """Raised when the arguments parse successfully but are invalid or incompatible."""


def command(*arguments: str) -> Callable[[Action], Action]:
    """Register a function as the subcommand of the same name. Its docstring is used as the help text."""

    def register(action: Action) -> Action:
        COMMANDS[action] = arguments
        return action

    return register


@command("name", "data_dir", "--out", "--work-dir", *RULE)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over stored tables."""
    query_params = inspect.signature(QUERIES[args.name]).parameters
    options = {
        name: value
        for name, value in [
            ("rule", _get_rule_overrides(args)),
            ("work_dir", args.work_dir),
        ]
        if value
    }
    if unsupported := sorted(options.keys() - query_params.keys()):
        raise UsageError(f"{args.name} takes no {' and no '.join(unsupported)}")
    if "rule" in options:
        options["rule"] = _build_rule(args, query_params["rule"].default)
    _write_or_show(QUERIES[args.name](spark, args.data_dir, **options), args)


@command("logs", "output", "--archive", *RULE)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marked table from log files, judging by event time."""
    marked.backfill(_build_log_source(spark, args), args.output, _build_rule(args))


@command("logs", "topic", *JOB, *KAFKA, "--archive")
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of new log files to the topic."""
    Collector(spark, args.job_dir, _build_topic(spark, args)).run(
        _build_log_source(spark, args), args.every
    )


@command("logs", *JOB, "--archive", "--cassandra", *DETECTOR)
def deploy(spark: SparkSession, args: Namespace) -> None:
    """Collect, detect and mark in one process, from log files to marked requests."""
    topic = FolderTopic(spark, f"{args.job_dir}/collector/topic", args.max_files)
    marking_job = _build_marking_job(spark, args)
    pipeline = Deployment(
        Collector(spark, f"{args.job_dir}/collector", topic), marking_job
    )
    pipeline.run(_build_log_source(spark, args), args.every, args.end_of_input)
    _warn_if_requests_buffered(marking_job)


@command(*ON_TOPIC, "--cassandra", *DETECTOR)
def detect_and_mark(spark: SparkSession, args: Namespace) -> None:
    """Find bots in the topic, and store every request with a bot flag."""
    _run_micro_batch_job(
        _build_marking_job(spark, args), _build_message_source(spark, args), args
    )


@command(*ON_TOPIC, "--typed", *DETECTOR)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Find bots in the topic, and only publish the blocklist or the bot set."""
    source, parser = _build_source_and_parser(spark, args)
    _run_micro_batch_job(
        Detect(_build_detector(spark, args), parser, _build_wait_policy(args)),
        source,
        args,
    )


@command(
    *ON_TOPIC,
    "blocklist",
    "--typed",
    "--parser",
    "--cassandra",
    "--ttl-s",
    "--end-of-input",
)
def mark(spark: SparkSession, args: Namespace) -> None:
    """Flag and store the topic's requests by a blocklist that another job writes."""
    if args.typed and args.cassandra:
        raise UsageError("--typed and --cassandra exclude each other")
    source, parser = _build_source_and_parser(spark, args)
    job = BlocklistMarker(
        spark,
        args.job_dir,
        args.blocklist,
        _build_rule(args),
        parser,
        _build_sink(spark, args),
    )
    _run_micro_batch_job(job, source, args)


@command("store", "--per-batch", "--at", "--ttl-s", "--out")
def bots(spark: SparkSession, args: Namespace) -> None:
    """Show the bots that a detector currently lists. It may be running."""
    store = (StoredBotSet if args.per_batch else StoredBlocklist)(
        spark, args.store, _build_rule(args)
    )
    if not store.writes.folder.exists():
        raise UsageError(f"{args.store} does not exist")
    _write_or_show(store.listed(int(time.time()) if args.at is None else args.at), args)


@command("tables")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small loads of stored tables, and retire what they replace."""
    compacted_paths = compact_tables(spark, args.tables)
    if not compacted_paths:
        raise UsageError(f"{args.tables} holds no table")
    print(*compacted_paths, sep="\n")


@command(*ON_TOPIC, "--parser", "--redis", "--cassandra", *RULE)
def live(spark: SparkSession, args: Namespace) -> None:
    """Detect and mark as two independent queries, by the wall clock."""
    rule = _build_rule(args)
    blocklist = RedisBlocklist(spark, args.redis, rule) if args.redis else None
    service = LiveService(
        spark, args.job_dir, rule, args.parser, blocklist, _build_sink(spark, args)
    )
    service.run(_build_message_source(spark, args), args.every)


@command(*ON_TOPIC)
def land(spark: SparkSession, args: Namespace) -> None:
    """Parse the topic into a typed table kept by day."""
    RequestLander(spark, args.job_dir).run(
        _build_message_source(spark, args), args.every
    )


@command(*ON_TOPIC, "commits", "group", "--parser", "--partitions")
def resume(spark: SparkSession, args: Namespace) -> None:
    """Store the requests that a consumer group has not read, and commit for it."""
    commits = spark.read.schema(schemas.OFFSET_COMMITS_SCHEMA).parquet(args.commits)
    job = ResumingConsumer(spark, args.job_dir, args.group, commits, args.parser)
    job.run(_build_message_source(spark, args), args.every)


@command(*ON_FEED, *RULE)
def count(spark: SparkSession, args: Namespace) -> None:
    """Keep running window counts of typed requests."""
    WindowCounter(spark, args.job_dir, _build_rule(args)).run(
        _build_request_source(spark, args), args.every
    )


@command(*ON_FEED, *BY_BATCH)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Log the stateful detector's alerts on typed requests."""
    _run_micro_batch_job(
        AlertLogger(spark, args.job_dir, _build_rule(args), _build_wait_policy(args)),
        _build_request_source(spark, args),
        args,
    )


@command(*ON_FEED, *RULE)
def sliding(spark: SparkSession, args: Namespace) -> None:
    """Apply the rule to overlapping windows of typed requests."""
    SlidingDetector(spark, args.job_dir, _build_rule(args)).run(
        _build_request_source(spark, args), args.every
    )


@command(*ON_FEED)
def sessions(spark: SparkSession, args: Namespace) -> None:
    """Group typed requests into visits."""
    Sessionizer(spark, args.job_dir).run(_build_request_source(spark, args), args.every)


@command(*ON_FEED)
def unviewed_clicks(spark: SparkSession, args: Namespace) -> None:
    """Store the clicks among typed requests that follow no view."""
    UnviewedClickFinder(spark, args.job_dir).run(
        _build_request_source(spark, args), args.every
    )


@command(*ON_FEED, "--ttl-s")
def notices(spark: SparkSession, args: Namespace) -> None:
    """Turn blocklist writes into block and release notices."""
    source = ParquetFeed(
        spark, args.feed, schemas.BLOCKLIST_WRITES_SCHEMA, args.max_files
    )
    NoticeFeed(spark, args.job_dir, _build_rule(args)).run(source, args.every)


@command("data_dir", "model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the model for the score command to stored requests and all labels."""
    train_minute_model(
        read_table(spark, args.data_dir, "web_requests"),
        read_labels(spark, args.data_dir),
        args.model,
    )


@command(*ON_FEED, "model")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score typed requests per address and minute."""
    MinuteScorer(spark, args.job_dir, args.model).run(
        _build_request_source(spark, args), args.every
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="botsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        action=None
    )
    for action, arguments in COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(
            action=action,
            every=None,
            max_files=None,
            partitions=None,
            end_of_input=False,
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and block until it finishes."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:31}{query_fn.__doc__}")
        return
    if args.every is not None and args.every < 0:
        parser.error("--every must not be negative")
    if args.every is not None and args.end_of_input:
        parser.error("--every and --end-of-input exclude each other")
    if args.max_files is not None and args.max_files < 1:
        parser.error("--max-files must be at least 1")
    spark = build_session()
    try:
        with default_settings(spark, get_local_settings(spark)):
            args.action(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.error(str(error))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


def _run_micro_batch_job(job: ArrivalBatchJob, source: Source, args: Namespace) -> None:
    job.run(source, args.every, end_of_input=args.end_of_input)
    _warn_if_requests_buffered(job)


def _warn_if_requests_buffered(job: ArrivalBatchJob) -> None:
    if job.progress.held:
        print(
            "The newest requests are held until more is known. If no more input will come, add --end-of-input."
        )


def _build_wait_policy(args: Namespace) -> Patience:
    overrides = {field.name: getattr(args, field.name) for field in fields(Patience)}
    return Patience(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _get_rule_overrides(args: Namespace) -> dict[str, int | bool]:
    overrides = {field.name: getattr(args, field.name, None) for field in fields(Rule)}
    return {name: value for name, value in overrides.items() if value is not None}


def _build_rule(args: Namespace, default: Rule = DEFAULT_RULE) -> Rule:
    try:
        return replace(default, **_get_rule_overrides(args))
    except ValueError as error:
        raise UsageError(error) from error


def _build_log_source(spark: SparkSession, args: Namespace) -> LogFolder:
    return (LogArchive if args.archive else LogFolder)(spark, args.logs, args.max_files)


def _build_topic(spark: SparkSession, args: Namespace) -> KafkaTopic | FolderTopic:
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic,
            dict(args.kafka_option or []),
            args.partitions,
        )
    return FolderTopic(spark, args.topic, args.max_files)


def _build_message_source(spark: SparkSession, args: Namespace) -> Source:
    if args.dump and args.kafka:
        raise UsageError("--dump and --kafka exclude each other")
    if args.dump:
        return ParquetFeed(
            spark, args.topic, schemas.TOPIC_MESSAGES_SCHEMA, args.max_files
        )
    return _build_topic(spark, args)


def _build_source_and_parser(
    spark: SparkSession, args: Namespace
) -> tuple[Source, str]:
    """Return the input source and the name of its parser."""
    if args.typed and (args.dump or args.kafka):
        raise UsageError("--typed, --dump and --kafka exclude each other")
    if args.typed:
        return (
            ParquetFeed(spark, args.topic, schemas.WEB_REQUESTS_SCHEMA, args.max_files),
            TYPED,
        )
    return _build_message_source(spark, args), args.parser


def _build_request_source(spark: SparkSession, args: Namespace) -> Source:
    return ParquetFeed(spark, args.feed, schemas.WEB_REQUESTS_SCHEMA, args.max_files)


def _build_sink(spark: SparkSession, args: Namespace) -> CassandraSink | None:
    return CassandraSink(spark, *args.cassandra) if args.cassandra else None


def _build_detector(spark: SparkSession, args: Namespace) -> Detector:
    if args.per_batch and args.redis:
        raise UsageError("--per-batch and --redis exclude each other")
    if args.per_batch:
        return PerBatchDetector(
            spark, args.job_dir, _build_rule(args, STRICT_RULE), args.store
        )
    rule = _build_rule(args)
    redis_mirror = RedisBlocklist(spark, args.redis, rule) if args.redis else None
    return StatefulDetector(spark, args.job_dir, rule, args.store, redis_mirror)


def _build_marking_job(spark: SparkSession, args: Namespace) -> DetectAndMark:
    return DetectAndMark(
        _build_detector(spark, args),
        args.parser,
        _build_wait_policy(args),
        _build_sink(spark, args),
    )
