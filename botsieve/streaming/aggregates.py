"""Jobs that aggregate typed requests by event time and evict state older than the watermark."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botsieve.folders import Folder
from botsieve.functions.counts import IS_CLICK, request_counts
from botsieve.operators.requests import (
    CLOCK_SKEW_TOLERANCE_S,
    filter_on_time_requests,
    filter_valid_requests,
)
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import column_names
from botsieve.sources.stores import AppendTable, KeyedTable
from botsieve.streaming.job import StreamJob
from botsieve.streaming.recent import RecentRequests

# Clock skew can go in either direction, so the delay must exceed twice the tolerance to keep all on-time requests.
ON_TIME_WATERMARK_S = 2 * CLOCK_SKEW_TOLERANCE_S + 1

# Empty micro-batches update no rows. Closed windows are evicted from state by the next non-empty one.
UPDATE_MODE_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

WINDOW_COUNTS_SCHEMA = "ip STRING, window_start BIGINT, window_end BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT"
SLIDING_WINDOWS_SCHEMA = (
    "ip STRING, window_start BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT"
)
SESSIONS_SCHEMA = "ip STRING, first_time BIGINT, last_time BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT"


def with_watermark(requests: DataFrame, watermark_s: int) -> DataFrame:
    """Add the event timestamp ``happened_at`` and set a watermark of ``watermark_s`` seconds on it."""
    timestamped = requests.withColumn("happened_at", F.timestamp_seconds("event_time"))
    return timestamped.withWatermark("happened_at", f"{watermark_s} seconds")


def running_window_counts(
    requests: DataFrame, rule: Rule, *extra_aggs: Column
) -> DataFrame:
    """Compute running request, click and transition counts, plus ``extra_aggs``, per IP and tumbling window."""
    bounds = (
        "unix_seconds(window.start) AS window_start",
        "unix_seconds(window.end) AS window_end",
    )
    windows = (
        with_watermark(requests, rule.watermark_s)
        .groupBy("ip", F.window("happened_at", f"{rule.window_s} seconds"))
        .agg(*request_counts(), *extra_aggs)
    )
    return windows.selectExpr("ip", *bounds, "* EXCEPT (ip, window)")


def append_stateful(table: AppendTable, rows: DataFrame, micro_batch: int) -> None:
    """Idempotently append a stateful query's output. A replayed micro-batch is still evaluated to advance the state."""
    if table.has_load(micro_batch):
        rows.write.save(format="noop", mode="append")
    else:
        table.append(rows, micro_batch)


def create_update_log(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Create an aggregate's update log, keyed by its first two columns. The highest ``requests`` marks the latest."""
    columns = column_names(schema)
    latest_values = [
        F.expr(f"max_by({column}, requests) AS {column}") for column in columns[2:]
    ]
    return KeyedTable(
        spark,
        path,
        schema,
        lambda updates: updates.groupBy(*columns[:2]).agg(*latest_values),
    )


class UpdateModeJob(StreamJob):
    """Writes the aggregate rows changed by each micro-batch, so rows are visible before they are final."""

    needs_order = True

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        super().__init__(spark, folder)
        self.updates = create_update_log(spark, f"{folder}/updates", schema)

    def latest(self) -> DataFrame:
        """Return the latest row per key. After compaction each key is stored once, so the read needs no shuffle."""
        return self.updates.read()


class WindowCounter(UpdateModeJob):
    """Maintains running counts per IP and window, accepting late requests within the rule's watermark."""

    settings = UPDATE_MODE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, folder, WINDOW_COUNTS_SCHEMA)
        self.rule = rule

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = running_window_counts(
            filter_valid_requests(stream), self.rule
        ).writeStream.outputMode("update")
        return changes.foreachBatch(partial(append_stateful, self.updates))


class OnTimeWindowJob(UpdateModeJob):
    """Aggregates on-time requests over ``window_s``-second windows, retaining them until their windows close."""

    # Columns the aggregation needs in addition to ip and event_time.
    kept_columns: Sequence[str] = ("event_type",)

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, window_s: int
    ) -> None:
        super().__init__(spark, folder, schema)
        self.recent = RecentRequests(
            spark, f"{folder}/recent", window_s, ON_TIME_WATERMARK_S
        )

    @abstractmethod
    def aggregate(self, requests: DataFrame, extra_agg: Column) -> DataFrame:
        """Compute the job's ``WindowAggregate``. The result must include a ``requests`` count."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = filter_on_time_requests(stream).selectExpr(
            "ip", "event_time", *self.kept_columns
        )
        return requests.writeStream.foreachBatch(self._update)

    def _update(self, requests: DataFrame, micro_batch: int) -> None:
        self.updates.append(
            self.recent.update(requests, micro_batch, self.aggregate), micro_batch
        )


class SlidingDetector(OnTimeWindowJob):
    """Applies the rule to sliding windows to detect bursts that span a window boundary.

    Grouping by individual window would duplicate every request across several groups. Instead, each group holds the
    counters for a bucket of consecutive windows, so most requests belong to only one group.
    """

    WINDOWS_PER_ROW = 15

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = DEFAULT_RULE,
        slide_s: int = 2,
    ) -> None:
        bucket_duration_s = (self.WINDOWS_PER_ROW - 1) * slide_s + max(
            rule.window_s, slide_s
        )
        super().__init__(spark, folder, SLIDING_WINDOWS_SCHEMA, bucket_duration_s)
        self.rule = rule
        self.slide_s = slide_s

    def aggregate(self, requests: DataFrame, extra_agg: Column) -> DataFrame:
        window_s = self.rule.window_s
        bucket_slide_s = self.WINDOWS_PER_ROW * self.slide_s
        window_starts = range(0, bucket_slide_s, self.slide_s)
        bucket = F.window(
            "happened_at",
            f"{self.recent.window_s} seconds",
            f"{bucket_slide_s} seconds",
        )
        window_conditions = [
            f"second >= {start} AND second < {start + window_s}"
            for start in window_starts
        ]
        counts = ", ".join(f"count_if({condition})" for condition in window_conditions)
        clicks = ", ".join(
            f"count_if({condition} AND is_click)" for condition in window_conditions
        )
        return (
            requests.withColumn("happened_at", F.timestamp_seconds("event_time"))
            .select("*", bucket, F.expr(f"{IS_CLICK} AS is_click"))
            .withColumn("second", F.expr("event_time - unix_seconds(window.start)"))
            .groupBy("ip", "window")
            .agg(
                F.expr(f"array({counts}) AS request_counts"),
                F.expr(f"array({clicks}) AS click_counts"),
                extra_agg,
            )
            .filter(self.rule.broken_by("array_max(request_counts)"))
            .selectExpr("*", "posexplode(request_counts) AS (position, requests)")
            .filter(self.rule.broken_by())
            .selectExpr(
                "*",
                "unix_seconds(window.end) AS window_end",
                f"unix_seconds(window.start) + position * {self.slide_s} AS window_start",
                "requests",
                "click_counts[position] AS clicks",
                "requests - click_counts[position] AS transitions",
            )
        )


class Sessionizer(StreamJob):
    """Groups each IP's requests into sessions, which end after more than ``gap_s`` seconds of inactivity."""

    # Merge sessions within each partition before the shuffle, so a hot key sends few rows to the state store.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = 600) -> None:
        super().__init__(spark, folder)
        self.gap_s = gap_s
        self.finished = AppendTable(spark, f"{folder}/sessions", SESSIONS_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Event times are whole seconds, so the extra millisecond only keeps a gap of exactly gap_s in the same session.
        session = F.session_window("happened_at", f"{self.gap_s} seconds 1 millisecond")
        sessions = (
            with_watermark(filter_on_time_requests(stream), ON_TIME_WATERMARK_S)
            .groupBy("ip", session)
            .agg(
                F.expr("min(event_time) AS first_time"),
                F.expr("max(event_time) AS last_time"),
                F.expr("count(*) AS requests"),
                F.expr(f"sum(bigint({IS_CLICK})) AS clicks"),
            )
            .selectExpr("*", "requests - clicks AS transitions")
        )
        return sessions.writeStream.foreachBatch(
            partial(append_stateful, self.finished)
        )

    def sessions(self) -> DataFrame:
        """Return the closed sessions plus the open ones in the state store. Call only while the job is stopped."""
        if not Folder(self.spark, self.checkpoint).find("commits/[0-9]*"):
            return self.finished.read()
        # The state store names each value field after its aggregate function.
        open_sessions = self.spark.read.load(
            self.checkpoint, format="statestore"
        ).selectExpr(
            "key.ip",
            "value.min AS first_time",
            "value.max AS last_time",
            "value.count AS requests",
            "value.sum AS clicks",
            "value.count - value.sum AS transitions",
        )
        return self.finished.read().unionByName(open_sessions)
