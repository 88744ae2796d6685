"""Filter and enrich requests, and report data quality issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import IS_CLICK
from botsieve.functions.times import ARRIVAL_SECOND, HOUR_S, MAX_EVENT_TIME, floor_to
from botsieve.operators.joins import LookupTable
from botsieve.rule import Rule

# Maximum difference between event time and arrival time before the sender's clock is considered unreliable.
CLOCK_SKEW_TOLERANCE_S = 10

# A table with a few numeric values per arrival batch can be broadcast without a size check up to this many batches.
MAX_BROADCAST_BATCHES = 10_000

HAS_VALID_EVENT_TIME = f"event_time >= 0 AND event_time <= {MAX_EVENT_TIME}"


def filter_valid_requests(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null IP and a valid event time. Duplicate rows count as separate requests."""
    return df.filter(f"ip IS NOT NULL AND {HAS_VALID_EVENT_TIME}")


def filter_on_time_requests(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null IP and clock skew within tolerance, which bounds how far out of order they are."""
    return df.filter(
        f"ip IS NOT NULL AND event_time >= {ARRIVAL_SECOND} - {CLOCK_SKEW_TOLERANCE_S} "
        f"AND event_time <= {ARRIVAL_SECOND} + {CLOCK_SKEW_TOLERANCE_S}"
    )


def with_batch_start(df: DataFrame, rule: Rule) -> DataFrame:
    """Add ``batch_start``, the first second of the arrival batch that each row belongs to."""
    return df.withColumn("batch_start", floor_to(ARRIVAL_SECOND, rule.batch_s))


def join_per_batch(
    df: DataFrame, batch_values: DataFrame, force_broadcast: bool
) -> DataFrame:
    """Left-join per-batch values. Set ``force_broadcast`` if there are at most ``MAX_BROADCAST_BATCHES`` batches."""
    if force_broadcast:
        return df.join(F.broadcast(batch_values), "batch_start", "left")
    return LookupTable(batch_values, "batch_start").join_to(df)


def with_count_indicators(requests: DataFrame) -> DataFrame:
    """Add the 0/1 indicator columns ``requests``, ``clicks`` and ``transitions``."""
    return requests.selectExpr(
        "*",
        "1L AS requests",
        f"bigint({IS_CLICK}) AS clicks",
        f"bigint(NOT {IS_CLICK}) AS transitions",
    )


def count_quality_issues_by_hour(df: DataFrame) -> DataFrame:
    """Count the rows with each data quality issue per arrival hour. A row can have multiple issues."""
    return df.groupBy(floor_to(ARRIVAL_SECOND, HOUR_S).alias("hour_start")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(ip IS NULL OR ip = '') AS missing_ip"),
        F.expr("count_if(event_type IS NULL OR event_type = '') AS missing_type"),
        F.expr("count_if(url IS NULL OR url = '') AS missing_url"),
        F.expr(f"count(*) - count_if({HAS_VALID_EVENT_TIME}) AS bad_time"),
        F.expr(
            f"count_if({HAS_VALID_EVENT_TIME} AND event_time > {ARRIVAL_SECOND} + {CLOCK_SKEW_TOLERANCE_S}) AS ahead"
        ),
        F.expr(
            rf"count_if(NOT {IS_CLICK} AND event_type RLIKE r'(?i)\A *click *\z') AS near_clicks"
        ),
    )
