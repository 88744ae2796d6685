"""Consumer jobs that persist their input without running bot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.functions.times import utc_date
from botsieve.operators.offsets import get_current_offsets
from botsieve.operators.parsing import (
    TYPED,
    parse_messages,
    extract_requests,
    with_json_fields,
)
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import (
    MARKED_REQUESTS_SCHEMA,
    MARKED_TYPED_REQUESTS_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
)
from botsieve.session import cached
from botsieve.sources.blocklists import StoredBlocklist
from botsieve.sources.feeds import ParquetFeed
from botsieve.sources.sinks import MarkedSink
from botsieve.sources.stores import AppendTable, SnapshotTable
from botsieve.sources.topics import KafkaTopic
from botsieve.streaming.arrivals import ArrivalBatchJob, BatchRange
from botsieve.streaming.job import StreamJob

REQUESTS_WITH_OFFSETS_SCHEMA = "partition_no BIGINT, msg_offset BIGINT, ip STRING, event_time BIGINT, event_type STRING, url STRING"


class RequestLander(StreamJob):
    """Parses each message once as JSON into a date-partitioned table. Invalid messages go to a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.requests = AppendTable(
            spark,
            f"{folder}/requests",
            f"{REQUESTS_WITH_OFFSETS_SCHEMA}, event_date STRING",
            partition_by=["event_date"],
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{TOPIC_MESSAGES_SCHEMA}, reason STRING"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        payload_if_rejected = F.expr("if(reason IS NULL, NULL, payload)")
        parsed = with_json_fields(stream, F.col("payload")).withColumn(
            "payload", payload_if_rejected
        )
        return parsed.writeStream.foreachBatch(self._store)

    def _store(self, parsed: DataFrame, micro_batch: int) -> None:
        with cached(parsed):
            requests = parsed.filter("reason IS NULL").withColumn(
                "event_date", utc_date("event_time")
            )
            self.requests.append(requests, micro_batch)
            self.quarantine.append(parsed.filter("reason IS NOT NULL"), micro_batch)


class BlocklistMarker(ArrivalBatchJob):
    """Writes every request with a flag for whether other jobs had blocklisted its IP at arrival time.

    ``blocklist_path`` is a detector's store or any Parquet table with ``ip`` and ``flagged_at``. Its file listing is
    refreshed on every step, and it need not exist yet. If a detector publishes its progress there, requests are
    buffered until the detector has passed them, so the flags do not depend on which job runs faster.
    """

    needs_whole_batches = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        blocklist_path: str,
        rule: Rule = DEFAULT_RULE,
        parser: str = "positional",
        sink: MarkedSink | None = None,
    ) -> None:
        super().__init__(spark, folder, batch_s=1)
        marked_schema = (
            MARKED_TYPED_REQUESTS_SCHEMA if parser == TYPED else MARKED_REQUESTS_SCHEMA
        )
        self.schema = marked_schema.replace("is_bot BOOLEAN", "batch_start BIGINT")
        self.rule = rule
        self.parser = parser
        self.blocklist = StoredBlocklist(spark, blocklist_path, rule)
        self.marked = sink or AppendTable(spark, f"{folder}/marked", marked_schema)

    def requests(self, stream: DataFrame) -> DataFrame:
        return extract_requests(stream, self.parser)

    def first_incomplete(self) -> int:
        detector_progress = self.blocklist.complete_before()
        return (
            self.end_of_held()
            if detector_progress is None
            else min(detector_progress, self.end_of_held())
        )

    def on_idle(self) -> None:
        self.decide_before(self.first_incomplete())

    def decide(self, step: BatchRange) -> None:
        block_intervals = self.blocklist.between(step.first, step.last)
        self.marked.append(
            block_intervals.flag(step.requests, at="batch_start"), step.number
        )


class ResumingConsumer(StreamJob):
    """Resumes from a consumer group's offsets, writing its unread requests and committing offsets on its behalf.

    The group's last commit is treated as the restart time, and partitions without a commit start with messages that
    arrive after it. A group with no commits starts at the latest offsets. In both cases, the starting offsets are
    pinned on the first run and pushed down to the source, so restarts do not change them and earlier messages are
    never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group: str,
        earlier_commits: DataFrame,
        parser: str = "positional",
    ) -> None:
        super().__init__(spark, folder)
        self.group = group
        self.earlier_commits = earlier_commits.filter(F.col("group_name") == group)
        self.parser = parser
        self.requests = AppendTable(
            spark, f"{folder}/requests", REQUESTS_WITH_OFFSETS_SCHEMA
        )
        self.commits = AppendTable(spark, f"{folder}/commits", OFFSET_COMMITS_SCHEMA)
        self._start = SnapshotTable(
            spark, f"{self.checkpoint}/start_positions", OFFSET_COMMITS_SCHEMA
        )
        self._restarted_us: int | None = None

    def positions(self) -> DataFrame:
        """Return the current offset per partition from this job's commits, falling back to the group's earlier ones."""
        initial_offsets = (
            self._start.read() if self._start.versions() else self.earlier_commits
        )
        return get_current_offsets(initial_offsets.unionByName(self.commits.read()))

    def start(
        self, source: KafkaTopic | ParquetFeed, every_s: int | None = None
    ) -> StreamingQuery:
        self._refuse_tables_without_checkpoint()
        if not self._start.versions():
            self._start.write(self._first_positions(source))
        start_rows = (
            self._start.read()
            .selectExpr("partition_no", "next_offset", "unix_micros(committed_at)")
            .collect()
        )
        self._restarted_us = max(
            (commit_us for _, _, commit_us in start_rows if commit_us is not None),
            default=None,
        )
        offsets = {partition: offset for partition, offset, _ in start_rows}
        return super().start(source.starting_at(offsets, self._restarted_us), every_s)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._consume)

    def _first_positions(self, source: KafkaTopic | ParquetFeed) -> DataFrame:
        if not self.earlier_commits.isEmpty():
            return get_current_offsets(self.earlier_commits)
        end_offsets = [
            (self.group, partition, offset, None)
            for partition, offset in source.end_offsets().items()
        ]
        return self.spark.createDataFrame(end_offsets, OFFSET_COMMITS_SCHEMA)

    def _consume(self, messages: DataFrame, micro_batch: int) -> None:
        restarted_at = F.timestamp_micros(F.lit(self._restarted_us).cast("bigint"))
        with cached(messages):
            self.requests.append(
                parse_messages(messages, self.parser), micro_batch, keep_empty=False
            )
            new_commits = messages.groupBy("partition_no").agg(
                F.lit(self.group).alias("group_name"),
                F.expr("max(msg_offset) + 1 AS next_offset"),
                F.greatest(F.max("arrived_at"), restarted_at).alias("committed_at"),
            )
            self.commits.append(new_commits, micro_batch, keep_empty=False)
