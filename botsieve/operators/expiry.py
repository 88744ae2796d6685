"""Check whether a key was active at a given time using an equi-join instead of a range join.

A write at second ``s`` keeps its key active during ``[s, s + ttl)``. With time bucketed into spans of one TTL, a write
covers the rest of its own span and the start of the next. Each key and span therefore needs only two timestamps,
regardless of the number of writes: when coverage from the previous span ends, and when its own coverage starts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.joins import LookupTable


class TtlIntervals:
    """The intervals during which keys are active, derived from their write times and a TTL."""

    def __init__(
        self,
        writes: DataFrame,
        time_col: str,
        ttl_s: int,
        keys: Sequence[str] = ("ip",),
    ) -> None:
        self.keys = keys
        self.ttl_s = ttl_s
        bounds_sql = f"stack(2, {time_col}, NULL, NULL, {time_col} + {ttl_s}) AS (covered_from, covered_until)"
        self.spans = (
            writes.selectExpr(*keys, bounds_sql)
            .groupBy(
                *keys,
                floor_to("coalesce(covered_from, covered_until)", ttl_s).alias("span"),
            )
            .agg(
                F.expr("min(covered_from) AS covered_from"),
                F.expr("max(covered_until) AS covered_until"),
            )
        )

    def flag(self, df: DataFrame, at: str, name: str = "is_bot") -> DataFrame:
        """Add a boolean column for whether the key is active at time ``at``, without dropping or duplicating rows."""
        return self._flag(df, at, name, "left")

    def keep_listed(self, df: DataFrame, at: str) -> DataFrame:
        """Return the rows whose key is active at time ``at``."""
        return (
            self._flag(df, at, "is_listed", "inner")
            .filter("is_listed")
            .drop("is_listed")
        )

    def changes(self) -> DataFrame:
        """Return the times at which each key becomes active (``block``) or expires (``release``)."""
        return (
            self.spans.filter("NOT coalesce(covered_from <= covered_until, false)")
            .selectExpr(
                *self.keys,
                "stack(2, covered_from, 'block', covered_until, 'release') AS (changed_at, change)",
            )
            .filter("changed_at IS NOT NULL")
        )

    def _flag(self, df: DataFrame, at: str, name: str, how: str) -> DataFrame:
        joined = LookupTable(self.spans, *self.keys, "span").join_to(
            df.withColumn("span", floor_to(at, self.ttl_s)), how
        )
        is_active = f"coalesce({at} >= covered_from OR {at} < covered_until, false)"
        return joined.selectExpr(
            *(f"`{column}`" for column in df.columns), f"{is_active} AS {name}"
        )
