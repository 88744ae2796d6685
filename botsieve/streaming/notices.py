"""Convert the stream of blocklist writes into block and release notices for a firewall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.operators.expiry import TtlIntervals
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.session import materialize
from botsieve.sources.stores import AppendTable, SnapshotTable
from botsieve.streaming.job import StreamJob

NOTICES_SCHEMA = "ip STRING, changed_at BIGINT, change STRING"


class NoticeFeed(StreamJob):
    """Reads blocklist writes in ``flagged_at`` order and emits a notice only when an IP's status changes.

    The only state is the pending release of each blocklisted IP. The latest write across all IPs acts as the
    watermark: once it passes a release time with no TTL refresh, the release is emitted and the IP is evicted.
    """

    needs_order = True

    def __init__(
        self, spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, folder)
        self.ttl_s = rule.ttl_s
        self.sent = AppendTable(spark, f"{folder}/notices", NOTICES_SCHEMA)
        self.pending = SnapshotTable(
            spark, f"{folder}/pending_releases", NOTICES_SCHEMA
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("ip", "flagged_at").writeStream.foreachBatch(self._notify)

    def notices(self) -> DataFrame:
        """Return the notices sent so far plus the pending releases, which a later write may still postpone."""
        return self.sent.read().unionByName(self.pending.read())

    def _notify(self, writes: DataFrame, batch_id: int) -> None:
        watermark = writes.selectExpr("max(flagged_at)").first()[0]
        if watermark is None:
            return
        # Reconstruct each blocked IP's last write from its pending release. Its block notice was already sent.
        blocked = self.pending.read(before=batch_id).selectExpr(
            "ip", f"changed_at - {self.ttl_s} AS flagged_at"
        )
        already_sent = blocked.selectExpr("ip", "flagged_at AS changed_at")
        changes = TtlIntervals(
            writes.unionByName(blocked), "flagged_at", self.ttl_s
        ).changes()
        new_notices = materialize(
            changes.join(already_sent, ["ip", "changed_at"], "left_anti")
        )
        is_pending = f"change = 'release' AND changed_at >= {watermark}"
        self.sent.append(new_notices.filter(f"NOT ({is_pending})"), batch_id)
        self.pending.write(new_notices.filter(is_pending), batch_id)
