"""Stateful and per-batch bot detectors for arrival batches, and the state they persist between steps."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.blocklist import entries_from_windows
from botsieve.operators.bot_set import BotSet
from botsieve.operators.expiry import TtlIntervals
from botsieve.operators.lateness import (
    OPEN_WINDOWS_SCHEMA,
    alerts,
    compute_running_counts,
)
from botsieve.operators.windows import detect_bots_per_batch
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from botsieve.schemas import column_names
from botsieve.sources.blocklists import Blocklist, StoredBlocklist, StoredBotSet
from botsieve.sources.stores import SnapshotTable
from botsieve.streaming.arrivals import BatchRange

# State persisted after each step: running counts that trigger an alert, belong to an open window, or both.
STEP_COUNTS_SCHEMA = f"{OPEN_WINDOWS_SCHEMA}, batch_start BIGINT, window_start BIGINT, added BIGINT, stays_open BOOLEAN"


class OpenWindows:
    """Running counts for open windows. A window is evicted once the watermark passes it.

    Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on micro-batch boundaries.
    This watermark advances once per arrival batch, which makes the results deterministic.
    """

    def __init__(self, spark: SparkSession, path: str, rule: Rule) -> None:
        self.rule = rule
        self._table = SnapshotTable(spark, path, STEP_COUNTS_SCHEMA)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the currently open windows, or those open at the start of step ``before``."""
        return (
            self._table.read(before)
            .filter("stays_open")
            .select(*column_names(OPEN_WINDOWS_SCHEMA))
        )

    def add(self, step: BatchRange) -> DataFrame:
        """Update the running counts with the step's requests and return the resulting alerts."""
        rule = self.rule
        watermark = (
            step.requests.selectExpr("max(event_time)").first()[0] or 0
        ) - rule.watermark_s
        counts = compute_running_counts(
            step.requests, rule, self.read(before=step.number), step.few_batches
        )
        counts = counts.selectExpr(
            "*",
            f"is_latest AND window_start + {rule.window_s} > {watermark} AS stays_open",
        )
        self._table.write(
            counts.filter(f"requests >= {rule.least_bot_requests} OR stays_open"),
            step.number,
        )
        return alerts(self._table.read(before=step.number + 1), rule)


class Detector(ABC):
    """Base class for incremental detectors that persist state under ``folder`` and publish bots to a store."""

    def __init__(self, spark: SparkSession, folder: str, rule: Rule) -> None:
        self.spark = spark
        self.folder = folder
        self.rule = rule

    @abstractmethod
    def detect(self, step: BatchRange) -> None:
        """Detect bots in the step's batches and publish them to the store."""

    @abstractmethod
    def blocked(self, step: BatchRange) -> TtlIntervals | BotSet:
        """Return which IPs were blocked, and when, during the most recently processed step."""

    @abstractmethod
    def has_published(self) -> bool:
        """Return whether anything has been written to the store."""

    def announce(self, complete_before: int | None) -> None:
        """Publish detection progress to the store's readers, if they support waiting on it."""
        return


class StatefulDetector(Detector):
    """Counts requests across batches and blocklists an IP in the batch where one of its windows hits the threshold.

    Blocklist entries expire independently. The blocklist is written to ``store``, by default under the job directory.
    Entries are also replicated to ``mirror``, such as a cache that other systems read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = DEFAULT_RULE,
        store: str | None = None,
        mirror: Blocklist | None = None,
    ) -> None:
        super().__init__(spark, folder, rule)
        self.windows = OpenWindows(spark, f"{folder}/open_windows", rule)
        self.blocklist = StoredBlocklist(spark, store or f"{folder}/blocklist", rule)
        self.mirror = mirror

    def detect(self, step: BatchRange) -> None:
        entries = entries_from_windows(self.windows.add(step), "batch_start", self.rule)
        self.blocklist.upsert(entries, step.last, step.number)
        if self.mirror:
            self.mirror.upsert(
                entries.filter(f"expires_at > {step.last}"), step.last, step.number
            )

    def blocked(self, step: BatchRange) -> TtlIntervals:
        return self.blocklist.between(step.first, step.last)

    def has_published(self) -> bool:
        return not self.blocklist.writes.read().isEmpty()

    def announce(self, complete_before: int | None) -> None:
        self.blocklist.announce(complete_before)


class PerBatchDetector(Detector):
    """Evaluates each batch independently and adds its bots to a set with one shared TTL, refreshed only on detection.

    The set is written to ``store``, by default under the job directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = STRICT_RULE,
        store: str | None = None,
    ) -> None:
        super().__init__(spark, folder, rule)
        self.bot_set = StoredBotSet(spark, store or f"{folder}/bot_set", rule)

    def detect(self, step: BatchRange) -> None:
        self.bot_set.upsert(
            detect_bots_per_batch(step.requests, self.rule, step.few_batches),
            step.number,
        )

    def blocked(self, step: BatchRange) -> BotSet:
        return self.bot_set.during(step.number)

    def has_published(self) -> bool:
        return self.bot_set.writes.last_load() is not None
