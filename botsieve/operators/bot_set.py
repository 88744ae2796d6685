"""The bot set: IP addresses with one summary each, and a single TTL shared by the whole set.

Any write resets the TTL for all members. Writes less than one TTL apart therefore belong to the same lifetime of the
set, which ends one TTL after its last write. A lifetime is identified by its expiry time, ``expires_at``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.joins import LookupTable
from botsieve.rule import Rule


class BotSet:
    """Membership history reconstructed from a table of writes (``ip``, ``summary``, ``flagged_at``).

    ``tie_break`` lists additional columns that break ties between writes for the same IP in the same second. Any
    remaining tie is resolved by taking the maximum summary.
    """

    def __init__(
        self, writes: DataFrame, rule: Rule, tie_break: Sequence[str] = ()
    ) -> None:
        self.ttl_s = rule.ttl_s
        self._spans = LookupTable(_lifetimes_by_ttl_bucket(writes, rule.ttl_s), "span")
        members = (
            self._with_lifetime(writes, "flagged_at")
            .groupBy("expires_at", "ip")
            .agg(
                _latest_summary(tie_break),
                F.expr("min(flagged_at) AS joined_at"),
                F.expr("max(flagged_at) AS flagged_at"),
            )
        )
        self._members = LookupTable(members, "expires_at", "ip")

    def members(self) -> DataFrame:
        """Return one row per lifetime and IP, with its latest summary and its first and last write times."""
        return self._members.rows

    def flag(self, requests: DataFrame, at: str) -> DataFrame:
        """Add ``is_bot``: whether the request's IP is a member at time ``at`` (epoch seconds)."""
        joined = self._members.join_to(self._with_lifetime(requests, at))
        is_member = f"coalesce({at} >= joined_at, false) AS is_bot"
        return joined.selectExpr(
            *(f"`{column}`" for column in requests.columns), is_member
        )

    def _with_lifetime(self, df: DataFrame, at: str) -> DataFrame:
        """Add the ``expires_at`` of the lifetime active at ``at`` (epoch seconds), or null if the set is empty then."""
        lifetime_expr = f"CASE WHEN {at} >= first_write THEN own_lifetime WHEN {at} < past_lifetime THEN past_lifetime END"
        with_buckets = self._spans.join_to(
            df.withColumn("span", floor_to(at, self.ttl_s))
        )
        return with_buckets.withColumn("expires_at", F.expr(lifetime_expr))


def get_current_members(
    writes: DataFrame, rule: Rule, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the members as of the last write. ``overstays`` flags those retained only by writes for other IPs.

    The start of the latest lifetime is derived from timestamps alone, so only that lifetime's writes are read in full.
    """
    last_lifetime_expr = (
        "max(struct(own_lifetime, -first_write AS minus_start)) AS last"
    )
    buckets = _lifetimes_by_ttl_bucket(writes, rule.ttl_s)
    started_at, expires_at = (
        buckets.selectExpr(last_lifetime_expr)
        .selectExpr("-last.minus_start", "last.own_lifetime")
        .first()
    )
    return (
        writes.filter(F.col("flagged_at") >= F.lit(started_at))
        .groupBy("ip")
        .agg(_latest_summary(tie_break), F.expr("max(flagged_at) AS flagged_at"))
        .withColumn("expires_at", F.lit(expires_at).cast("bigint"))
        .withColumn(
            "overstays",
            F.expr(f"flagged_at + {rule.ttl_s} <= expires_at - {rule.ttl_s}"),
        )
    )


def _latest_summary(tie_break: Sequence[str]) -> Column:
    return F.expr(
        f"max(struct({', '.join(['flagged_at', *tie_break, 'summary'])})).summary AS summary"
    )


def _lifetimes_by_ttl_bucket(writes: DataFrame, ttl_s: int) -> DataFrame:
    """Return each TTL-sized time bucket's first write, the lifetime of its writes, and that of the previous bucket's.

    Writes in the same bucket always share a lifetime, so the global sort only needs one row per bucket. At the
    default TTL that is 144 rows per day, regardless of traffic volume.
    """
    ends_lifetime = f"coalesce(lag(first_write) OVER (ORDER BY span DESC) - last_write >= {ttl_s}, true)"
    return (
        writes.groupBy(floor_to("flagged_at", ttl_s).alias("span"))
        .agg(
            F.expr("min(flagged_at) AS first_write"),
            F.expr("max(flagged_at) AS last_write"),
        )
        .selectExpr(
            "span",
            "first_write",
            f"if({ends_lifetime}, last_write + {ttl_s}, NULL) AS ends_at",
        )
        .selectExpr(
            "span", "first_write", "min(ends_at) OVER (ORDER BY span DESC) AS lifetime"
        )
        .selectExpr(
            f"""stack(2, span, first_write, lifetime, NULL, span + {ttl_s}, NULL, NULL, lifetime)
                AS (span, first_write, own_lifetime, past_lifetime)"""
        )
        .groupBy("span")
        .agg(
            *(
                F.expr(f"max({column}) AS {column}")
                for column in ("first_write", "own_lifetime", "past_lifetime")
            )
        )
    )
