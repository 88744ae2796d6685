"""Blocklist tables maintained by batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.counts import COUNT_COLUMNS
from botsieve.functions.entries import is_valid_summary
from botsieve.operators.blocklist import (
    ENTRY_ORDER_BY,
    entries_from_summaries,
    get_latest_per_ip,
)
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import BLOCKLIST_SCHEMA, BOT_SET_WRITES_SCHEMA
from botsieve.sources.stores import SnapshotTable

COMBINED_BLOCKLIST_SCHEMA = "ip STRING, origin STRING, requests BIGINT, clicks BIGINT, transitions BIGINT, flagged_at BIGINT, expires_at BIGINT"
COMBINED_ORDER_BY = ("flagged_at", "origin = 'blocklist'", *COUNT_COLUMNS)


class MergedBlocklist:
    """The latest entry per IP, including expired entries. Upserts are idempotent and order-independent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = BLOCKLIST_SCHEMA,
        order: Sequence[str] = ENTRY_ORDER_BY,
    ) -> None:
        self.order = order
        self.table = SnapshotTable(spark, path, schema)

    def upsert(self, entries: DataFrame) -> None:
        """Upsert a batch of entries. An entry replaces the existing one only if it is newer."""
        self.table.write(
            get_latest_per_ip(
                self.table.read().union(entries.select(*self.table.columns)), self.order
            )
        )

    def read(self) -> DataFrame:
        """Return one row per IP."""
        return self.table.read()


class BotSetMigration:
    """Migrates the bot set's text summaries into the typed blocklist, recording each entry's ``origin``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        self.rule = rule
        self.blocklist = MergedBlocklist(
            spark, f"{base_dir}/blocklist", COMBINED_BLOCKLIST_SCHEMA, COMBINED_ORDER_BY
        )
        self.quarantine = SnapshotTable(
            spark, f"{base_dir}/quarantine", BOT_SET_WRITES_SCHEMA
        )

    def run(self, entries: DataFrame, bot_set_writes: DataFrame) -> None:
        """Upsert both sources, preferring typed entries on ties, and quarantine writes with malformed summaries."""
        typed_df = entries.drop("window_start").selectExpr("*", "'blocklist' AS origin")
        parsed_df = entries_from_summaries(bot_set_writes, self.rule).selectExpr(
            "*", "'set' AS origin"
        )
        self.blocklist.upsert(typed_df.unionByName(parsed_df))
        self.quarantine.write(bot_set_writes.filter(~is_valid_summary("summary")))
