"""The blocklist: one entry per IP address, each expiring a fixed TTL after its own last write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import COUNT_COLUMNS
from botsieve.functions.entries import (
    is_valid_summary,
    parse_summary,
    parse_window_start,
)
from botsieve.functions.times import MINUTE_S, floor_to
from botsieve.operators.timeline import PRECEDING_ROWS_FRAME
from botsieve.rule import Rule

# Last write wins. The other columns are tie-breakers that make the result independent of processing order.
ENTRY_ORDER_BY = ("flagged_at", "window_start", *COUNT_COLUMNS)


def entries_from_writes(writes: DataFrame, rule: Rule) -> DataFrame:
    """Parse raw writes to the shared blocklist into typed entries."""
    return writes.withColumn(
        "window_start", parse_window_start("window_text")
    ).selectExpr(
        "ip",
        "window_start",
        "bigint(requests_count) AS requests",
        "bigint(click_rate) AS clicks",
        "bigint(transitions_rate) AS transitions",
        "flagged_at",
        f"flagged_at + {rule.ttl_s} AS expires_at",
    )


def entries_from_windows(windows: DataFrame, flagged_at: str, rule: Rule) -> DataFrame:
    """Build entries for windows that violated the rule at ``flagged_at``, a SQL expression in epoch seconds."""
    return windows.selectExpr(
        "ip",
        "window_start",
        *COUNT_COLUMNS,
        f"{flagged_at} AS flagged_at",
        f"{flagged_at} + {rule.ttl_s} AS expires_at",
    )


def entries_from_summaries(bot_set_writes: DataFrame, rule: Rule) -> DataFrame:
    """Parse valid bot set writes into entries. The IP comes from the summary because keys may be truncated."""
    return bot_set_writes.filter(is_valid_summary("summary")).select(
        *parse_summary("summary"),
        "flagged_at",
        F.expr(f"flagged_at + {rule.ttl_s} AS expires_at"),
    )


def get_latest_per_ip(
    entries: DataFrame, order: Sequence[str] = ENTRY_ORDER_BY
) -> DataFrame:
    """Return the latest row per IP, ordered by the SQL expressions in ``order``. Nulls sort lowest."""
    value_columns = ", ".join(column for column in entries.columns if column != "ip")
    latest = F.expr(
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS newest"
    )
    return entries.groupBy("ip").agg(latest).select("ip", "newest.*")


def get_active_entries(entries: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return each IP's active entry and its ``seconds_left`` at ``as_of``, which defaults to the last write time."""
    now = entries.agg(F.max("flagged_at")).scalar() if as_of is None else F.lit(as_of)
    active = entries.withColumn("now", now).filter(
        "flagged_at <= now AND now < expires_at"
    )
    return get_latest_per_ip(
        active.selectExpr(
            "ip",
            "requests",
            "flagged_at",
            "expires_at",
            "expires_at - now AS seconds_left",
        ),
        order=("flagged_at", "requests"),
    )


def compute_size_timeline(entries: DataFrame, step_s: int = MINUTE_S) -> DataFrame:
    """Count the listed IPs at each multiple of ``step_s``, and how many of them are new since the previous step."""
    tick_ranges = entries.select(
        "ip",
        floor_to(f"flagged_at + {step_s - 1}", step_s).alias("first_tick"),
        floor_to(f"expires_at + {step_s - 1}", step_s).alias("released_tick"),
    )
    return (
        tick_ranges.withColumn(
            "as_of", F.expr(f"explode(sequence(first_tick, released_tick, {step_s}))")
        )
        .groupBy("as_of", "ip")
        .agg(
            F.expr("bool_or(as_of < released_tick) AS is_listed"),
            F.expr("bool_or(as_of > first_tick) AS was_listed"),
        )
        .filter("is_listed")
        .groupBy("as_of")
        .agg(
            F.expr("count(*) AS listed_ips"),
            F.expr("count_if(NOT was_listed) AS new_ips"),
        )
    )


def find_listing_periods(
    entries: DataFrame, set_members: DataFrame, rule: Rule
) -> DataFrame:
    """Merge each IP's blocklist and bot set intervals into continuous periods, with the detector in ``listed_by``.

    An IP's entries within one TTL-sized time bucket always overlap, so they are pre-aggregated. This limits the
    per-IP sort to at most two rows per TTL of history, regardless of the number of writes.
    """
    blocklist_intervals = entries.groupBy("ip", floor_to("flagged_at", rule.ttl_s)).agg(
        F.expr("min(flagged_at) AS joined_at"), F.expr("max(expires_at) AS expires_at")
    )
    intervals = blocklist_intervals.selectExpr(
        "ip", "joined_at", "expires_at", "'stateful' AS detector"
    ).union(set_members.selectExpr("ip", "joined_at", "expires_at", "'per_batch'"))
    window_spec = "PARTITION BY ip ORDER BY joined_at, detector"
    return (
        intervals.selectExpr(
            "*",
            f"joined_at > max(expires_at) OVER ({window_spec} {PRECEDING_ROWS_FRAME}) AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS period")
        .groupBy("ip", "period")
        .agg(
            F.expr("min(joined_at) AS listed_from"),
            F.expr("max(expires_at) AS listed_until"),
            F.expr(
                "if(min(detector) = max(detector), min(detector), 'both') AS listed_by"
            ),
        )
        .drop("period")
    )
