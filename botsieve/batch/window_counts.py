"""An incrementally updated table of window counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.counts import COUNT_COLUMNS, sum_columns
from botsieve.operators.windows import count_windows
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.sources.stores import HourlyTable

WINDOW_COUNTS_SCHEMA = (
    "ip STRING, window_start BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT, "
    "first_load BIGINT, last_load BIGINT"
)


class WindowCountTable:
    """Counts per IP and window. Writes are idempotent by load number, so a load is never double-counted."""

    def __init__(
        self, spark: SparkSession, path: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        self.rule = rule
        self.table = HourlyTable(
            spark, path, WINDOW_COUNTS_SCHEMA, "window_start", _merge_counts
        )

    def merge(self, requests: DataFrame, load: int) -> None:
        """Add a load's requests to the window counts. Loads must arrive in ascending order.

        Counts are additive, so this writes only the affected windows and reads no existing rows.
        """
        if self.table.has_load(load):
            return
        last_load = self.table.last_load()
        if last_load is not None and load < last_load:
            raise ValueError(
                f"load {load} comes after load {last_load}; give it a greater number"
            )
        delta_df = count_windows(requests, self.rule).selectExpr(
            "*", f"{load}L AS first_load", f"{load}L AS last_load"
        )
        self.table.append(delta_df, load)

    def read(self) -> DataFrame:
        """Return the counts aggregated across all loads."""
        return self.table.read().drop("hour")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ip", "window_start").agg(
        *sum_columns(*COUNT_COLUMNS),
        F.expr("min(first_load) AS first_load"),
        F.expr("max(last_load) AS last_load"),
    )
