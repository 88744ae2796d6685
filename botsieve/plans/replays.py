"""Replay stored tables through the streaming jobs, and return the jobs' stored output.

Each table is replayed unchanged, in arrival order and in micro-batches of bounded size. At an arbitrary point about
halfway through, the job is stopped and restarted from its checkpoint.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from botsieve.models.classifier import split_labels
from botsieve.operators.blocklist import find_listing_periods
from botsieve.operators.parsing import TYPED
from botsieve.plans.scoring import TRAIN_BEFORE
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from botsieve.session import default_settings, create_scratch_dir
from botsieve.sources.logs import LogArchive
from botsieve.sources.playback import NUM_DELIVERIES, TableReplay, deliver_logs
from botsieve.sources.tables import read_labels, read_table, table_path
from botsieve.sources.topics import FolderTopic
from botsieve.streaming.aggregates import Sessionizer, SlidingDetector, WindowCounter
from botsieve.streaming.clicks import UnviewedClickFinder
from botsieve.streaming.collector import Collector, Deployment
from botsieve.streaming.consumers import (
    BlocklistMarker,
    RequestLander,
    ResumingConsumer,
)
from botsieve.streaming.detection import AlertLogger, Detect, DetectAndMark
from botsieve.streaming.detectors import PerBatchDetector, StatefulDetector
from botsieve.streaming.job import StreamJob, run_concurrently
from botsieve.streaming.live import LiveService
from botsieve.streaming.notices import NoticeFeed
from botsieve.streaming.scoring import MinuteScorer, train_minute_model

# The live service reads its clock once per micro-batch, so the batch count limits the time resolution of its results.
LEAST_LIVE_MICRO_BATCHES = 12
# Its feed adds a subdirectory per micro-batch. Above 32, Spark would by default launch a job for every file listing.
LIVE_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def _replay(
    spark: SparkSession, data_dir: str, *readers: tuple[StreamJob, str]
) -> None:
    """Run jobs concurrently, each over its entire source table."""
    replays = {
        table: TableReplay(spark, data_dir, table)
        for table in {table for _, table in readers}
    }
    stages = [(job, replays[table].feed) for job, table in readers]
    for delivery_no, _ in enumerate(
        zip(*(replay.deliveries() for replay in replays.values()), strict=True), 1
    ):
        run_concurrently(stages, end_of_input=delivery_no == NUM_DELIVERIES)


def _replay_logs(
    spark: SparkSession, data_dir: str, job: Collector | Deployment
) -> None:
    archive = LogArchive(spark, create_scratch_dir(spark, "logs"))
    for is_last in deliver_logs(read_table(spark, data_dir, "log_lines"), archive):
        job.run(archive, end_of_input=is_last)


def collect_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector: publish every line of every log file without its array framing."""
    job = Collector(spark, create_scratch_dir(spark, "collector"))
    _replay_logs(spark, data_dir, job)
    return job.topic.read().select("file_name", "message")


def stream_detect_and_mark(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run the main job: count across batches, blocklist bursting IPs, and store every request with a bot flag."""
    job = DetectAndMark(
        StatefulDetector(spark, create_scratch_dir(spark, "stateful"), rule)
    )
    _replay(spark, data_dir, (job, "topic_messages"))
    return job.marked.read()


def stream_blocklist_upsert(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run only the main job's detection, and return the latest blocklist entry for each flagged IP."""
    detector = StatefulDetector(spark, create_scratch_dir(spark, "stateful"), rule)
    _replay(spark, data_dir, (Detect(detector), "topic_messages"))
    return detector.blocklist.read()


def microbatch_detect_and_mark(
    spark: SparkSession, data_dir: str, rule: Rule = STRICT_RULE
) -> DataFrame:
    """Run the per-batch job: evaluate batches independently, and store every request with its bot set membership."""
    job = DetectAndMark(
        PerBatchDetector(spark, create_scratch_dir(spark, "per-batch"), rule)
    )
    _replay(spark, data_dir, (job, "topic_messages"))
    return job.marked.read()


def microbatch_bot_set(
    spark: SparkSession, data_dir: str, rule: Rule = STRICT_RULE
) -> DataFrame:
    """Run only the per-batch job's detection, and return the members for each lifetime of the bot set."""
    detector = PerBatchDetector(spark, create_scratch_dir(spark, "per-batch"), rule)
    _replay(spark, data_dir, (Detect(detector), "topic_messages"))
    return detector.bot_set.read()


def stream_mark_from_blocklist(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run only marking: flag incoming requests against the shared blocklist written by other jobs."""
    job = BlocklistMarker(
        spark,
        create_scratch_dir(spark, "marker"),
        table_path(data_dir, "blocklist_writes"),
        rule,
    )
    _replay(spark, data_dir, (job, "topic_messages"))
    return job.marked.read()


def stream_detect_feeds_mark(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run detection on the topic and marking on other traffic, as two jobs that share only a blocklist."""
    work_dir = create_scratch_dir(spark, "two-jobs")
    blocklist_path = f"{work_dir}/blocklist"
    detection_job = Detect(
        StatefulDetector(spark, f"{work_dir}/detection", rule, store=blocklist_path)
    )
    marking_job = BlocklistMarker(
        spark, f"{work_dir}/marking", blocklist_path, rule, TYPED
    )
    _replay(
        spark,
        data_dir,
        (detection_job, "topic_messages"),
        (marking_job, "web_requests"),
    )
    return marking_job.marked.read()


def stream_publish_bots(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run both detectors, and use only their published output to derive when each IP was listed and by which."""
    work_dir = create_scratch_dir(spark, "publishers")
    strict_rule = replace(rule, inclusive=False)
    stateful = StatefulDetector(
        spark, f"{work_dir}/stateful", rule, store=f"{work_dir}/published/blocklist"
    )
    per_batch = PerBatchDetector(
        spark,
        f"{work_dir}/per-batch",
        strict_rule,
        store=f"{work_dir}/published/bot_set",
    )
    _replay(
        spark,
        data_dir,
        *(
            (Detect(detector, TYPED), "web_requests")
            for detector in (stateful, per_batch)
        ),
    )
    return find_listing_periods(
        stateful.blocklist.writes.read(), per_batch.bot_set.history().members(), rule
    )


def stream_logs_to_marked_store(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run the collector and the main job end to end, from log files to marked requests."""
    work_dir = create_scratch_dir(spark, "deployment")
    topic = FolderTopic(
        spark, f"{work_dir}/topic", max_files=spark.sparkContext.defaultParallelism
    )
    marking_job = DetectAndMark(StatefulDetector(spark, f"{work_dir}/marker", rule))
    _replay_logs(
        spark,
        data_dir,
        Deployment(Collector(spark, f"{work_dir}/collector", topic), marking_job),
    )
    return marking_job.marked.read()


def live_service_marking(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Run the live service on directories with both queries active, using the latest arrival time as its wall clock."""
    replay = TableReplay(spark, data_dir, "topic_messages", LEAST_LIVE_MICRO_BATCHES)
    now = 0
    service = LiveService(
        spark, create_scratch_dir(spark, "live"), rule, clock=lambda: now
    )
    with default_settings(spark, LIVE_SETTINGS), service.working_off(
        replay.feed
    ) as process_available:
        for last_arrival, files in replay.timetable():
            now = last_arrival
            replay.feed.publish_together(files)
            process_available()
    return service.marked.read()


def resume_from_committed_offsets(
    spark: SparkSession, data_dir: str, group: str = "bots-group"
) -> DataFrame:
    """Resume a consumer group from its committed offsets on the full topic, and store the unread requests."""
    replay = TableReplay(spark, data_dir, "topic_messages")
    commits = read_table(spark, data_dir, "offset_commits")
    job = ResumingConsumer(spark, create_scratch_dir(spark, "consumer"), group, commits)
    for _ in replay.deliveries(1):
        job.run(replay.feed)
    return job.requests.read()


def stream_land_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic once into a typed table partitioned by date, and quarantine invalid messages."""
    job = RequestLander(spark, create_scratch_dir(spark, "lander"))
    _replay(spark, data_dir, (job, "topic_messages"))
    return job.requests.read()


def stream_window_counts(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Maintain running counts per IP and window, and return the latest update for each window."""
    job = WindowCounter(spark, create_scratch_dir(spark, "counter"), rule)
    _replay(spark, data_dir, (job, "web_requests"))
    return job.latest()


def stream_bot_alerts(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Log an alert for every batch in which a window's count reaches the threshold or grows beyond it."""
    job = AlertLogger(spark, create_scratch_dir(spark, "alerts"), rule)
    _replay(spark, data_dir, (job, "web_requests"))
    return job.log.read()


def stream_sliding_bots(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Apply the rule to the stream using sliding windows with a two-second slide interval."""
    job = SlidingDetector(spark, create_scratch_dir(spark, "sliding"), rule)
    _replay(spark, data_dir, (job, "web_requests"))
    return job.latest()


def stream_blocklist_changes(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Reduce the stream of blocklist writes to the block and release events that a firewall needs."""
    job = NoticeFeed(spark, create_scratch_dir(spark, "notices"), rule)
    _replay(spark, data_dir, (job, "blocklist_writes"))
    return job.notices()


def stream_ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream to identify continuously active IPs."""
    job = Sessionizer(spark, create_scratch_dir(spark, "sessions"))
    _replay(spark, data_dir, (job, "web_requests"))
    return job.sessions()


def stream_clicks_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clicks in the stream on pages that the IP has not viewed in the preceding ten minutes."""
    job = UnviewedClickFinder(spark, create_scratch_dir(spark, "clicks"))
    _replay(spark, data_dir, (job, "web_requests"))
    return job.clicks()


def stream_model_scoring(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Train a model on historical requests and pre-cutoff labels, then score the stream per IP and minute."""
    work_dir = create_scratch_dir(spark, "scorer")
    train_labels = split_labels(read_labels(spark, data_dir), train_before).filter(
        "role = 'train'"
    )
    train_minute_model(
        read_table(spark, data_dir, "web_requests"), train_labels, f"{work_dir}/model"
    )
    job = MinuteScorer(spark, f"{work_dir}/job", f"{work_dir}/model")
    _replay(spark, data_dir, (job, "web_requests"))
    return job.latest()
