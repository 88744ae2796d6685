"""Blocklist stores, written by the detectors and read by both the detectors and other jobs."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.entries import window_text
from botsieve.operators.blocklist import get_latest_per_ip
from botsieve.operators.bot_set import BotSet, get_current_members
from botsieve.operators.expiry import TtlIntervals
from botsieve.rule import DEFAULT_RULE, STRICT_RULE, Rule
from botsieve.schemas import (
    BLOCKLIST_SCHEMA,
    BOT_SET_SCHEMA,
    BOT_SET_WRITES_SCHEMA,
    column_names,
)
from botsieve.sources.stores import AppendTable, ExpiringLog, SnapshotTable
from botsieve.sources.versions import JsonStateStore


class Blocklist(Protocol):
    """Store with one expiring entry per IP."""

    def upsert(self, entries_df: DataFrame, now: int, step: int) -> None:
        """Upsert entries matching ``schemas.BLOCKLIST_SCHEMA``. Idempotent for a given step."""

    def listed(self, now: int) -> DataFrame:
        """Return the unexpired entries, keyed by ``ip``."""


class StoredBlocklist:
    """Parquet-backed blocklist. Each write appends only changed entries, and the latest per IP takes precedence.

    The directory can be read as a plain table of all writes. The detector's progress is stored alongside the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        self.rule = rule
        self.writes = ExpiringLog(spark, path, BLOCKLIST_SCHEMA)
        self._progress = JsonStateStore(spark, f"{path}/_progress")

    def upsert(self, entries_df: DataFrame, now: int, step: int) -> None:
        """Upsert entries, which must have been flagged at or before ``now``."""
        self.writes.append(entries_df, step, expired_by=now + self.rule.ttl_s)

    def listed(self, now: int) -> DataFrame:
        """Return the latest active entry per IP as of ``now`` (epoch seconds)."""
        return get_latest_per_ip(
            self.writes.read(live_at=now).filter(
                f"flagged_at <= {now} AND expires_at > {now}"
            )
        )

    def between(self, start: int, end: int) -> TtlIntervals:
        """Return the blocked intervals overlapping ``[start, end]``, using the detector's published TTL if any."""
        ttl_s = self._progress.read().get("ttl_s", self.rule.ttl_s)
        writes_df = self.writes.read(live_at=start).filter(
            f"flagged_at > {start - ttl_s} AND flagged_at <= {end}"
        )
        return TtlIntervals(writes_df, "flagged_at", ttl_s)

    def read(self) -> DataFrame:
        """Return the latest entry per IP, including expired entries."""
        return get_latest_per_ip(self.writes.read())

    def announce(self, complete_before: int | None) -> None:
        """Publish the time before which all writes are complete. None tells readers not to wait for more writes."""
        self._progress.write(
            {"complete_before": complete_before, "ttl_s": self.rule.ttl_s}
        )

    def complete_before(self) -> int | None:
        """Return the value last published by ``announce``, or None if there is none."""
        return self._progress.read().get("complete_before")


class StoredBotSet:
    """Parquet-backed bot set with a single TTL for the whole set.

    The directory can be read as a plain table of all writes. The set can be long-lived, so its members are
    snapshotted periodically and readers only replay the writes since the latest snapshot.
    """

    SCHEMA = f"{BOT_SET_WRITES_SCHEMA}, bucket_start BIGINT"
    TIE_BREAK = ("bucket_start",)
    STEPS_PER_SNAPSHOT = 30

    def __init__(
        self, spark: SparkSession, path: str, rule: Rule = STRICT_RULE
    ) -> None:
        self.rule = rule
        self.writes = AppendTable(spark, path, self.SCHEMA)
        self._members = SnapshotTable(spark, f"{path}/_members", self.SCHEMA)

    def upsert(self, detections_df: DataFrame, step: int) -> None:
        """Upsert members and refresh the TTL of the whole set. Empty input does not refresh the TTL."""
        self.writes.append(detections_df, step, keep_empty=False)
        if (step + 1) % self.STEPS_PER_SNAPSHOT == 0:
            # The last write refreshed the TTL for all members, so use its time as every member's flagged_at.
            snapshot_exprs = (
                f"expires_at - {self.rule.ttl_s} AS flagged_at",
                "bigint(NULL) AS bucket_start",
            )
            self._members.write(
                self._current(before=step).selectExpr("ip", "summary", *snapshot_exprs),
                step,
            )

    def listed(self, now: int) -> DataFrame:
        """Return the members as of the last write, or no rows if the set has expired by ``now``."""
        return (
            self._current()
            .filter(f"expires_at > {now}")
            .select(*column_names(BOT_SET_SCHEMA))
        )

    def during(self, step: int) -> BotSet:
        """Return the membership history for the batches in ``step``, which must be the last step written."""
        return BotSet(self._recent(before=step), self.rule, self.TIE_BREAK)

    def history(self) -> BotSet:
        """Return the full membership history."""
        return BotSet(self.writes.read(), self.rule, self.TIE_BREAK)

    def read(self) -> DataFrame:
        """Return the members for each lifetime of the set, from creation to expiry."""
        return self.history().members().select(*column_names(BOT_SET_SCHEMA))

    def _current(self, before: int | None = None) -> DataFrame:
        return get_current_members(self._recent(before), self.rule, self.TIE_BREAK)

    def _recent(self, before: int | None) -> DataFrame:
        snapshot_step = max(
            (
                step
                for step in self._members.versions()
                if before is None or step < before
            ),
            default=-1,
        )
        return self._members.read(before=snapshot_step + 1).union(
            self.writes.read(after_load=snapshot_step)
        )


class RedisBlocklist:
    """Redis-backed blocklist whose entries expire by the server's clock. Requires the ``spark-redis`` package."""

    FORMAT = "org.apache.spark.sql.redis"
    # Field names must match what other consumers of the shared blocklist expect.
    FIELDS = "ip STRING, window STRING, transitionsRate BIGINT, clickRate BIGINT, requestsCount BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        rule: Rule,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.rule = rule
        self.options = {**(options or {}), "table": table, "key.column": "ip"}

    def upsert(self, entries_df: DataFrame, now: int, step: int) -> None:
        """Upsert the latest entry per IP, which also refreshes the key's TTL."""
        output_df = get_latest_per_ip(entries_df).select(
            "ip",
            window_text("window_start", self.rule.window_s).alias("window"),
            F.expr("transitions AS transitionsRate"),
            F.expr("clicks AS clickRate"),
            F.expr("requests AS requestsCount"),
        )
        output_df.write.save(
            format=self.FORMAT, mode="append", ttl=self.rule.ttl_s, **self.options
        )

    def listed(self, now: int) -> DataFrame:
        """Return the entries that have not yet expired in Redis."""
        return self.spark.read.load(
            format=self.FORMAT, schema=self.FIELDS, **self.options
        )
