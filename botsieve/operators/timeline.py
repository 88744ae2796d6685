"""Lookback operations that avoid sorting a key's entire history in one task.

History is aggregated to one row per key and second, then split into daily time buckets (``stretch``). A window
partitioned by ``(key, stretch)`` therefore has a bounded number of rows, regardless of key skew or history length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import request_counts
from botsieve.functions.times import DAY_S, floor_to

TIME_BUCKET_S = DAY_S

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def count_per_second(requests: DataFrame) -> DataFrame:
    """Count requests, clicks and transitions per IP and second."""
    return requests.groupBy("ip", "event_time").agg(*request_counts())


def with_time_buckets(df: DataFrame, time_col: str, lookback_s: int) -> DataFrame:
    """Add each row's time bucket as ``stretch``, and copy a bucket's last ``lookback_s`` seconds into the next one.

    The copies have ``borrowed`` set. They provide lookback context for the first rows of a bucket, and should be
    dropped once the window functions have run.
    """
    bucket_s = TIME_BUCKET_S * (1 + lookback_s // TIME_BUCKET_S)
    buckets = F.sequence(
        floor_to(time_col, bucket_s),
        floor_to(f"{time_col} + {lookback_s}", bucket_s),
        F.lit(bucket_s),
    )
    return df.withColumn("stretch", F.explode(buckets)).withColumn(
        "borrowed", F.expr(f"{time_col} < stretch")
    )


def count_gaps(requests: DataFrame) -> DataFrame:
    """Build a histogram of gaps between each IP's consecutive requests. Requests in the same second have gap 0."""
    bucket_gaps = (
        count_per_second(requests)
        .withColumn("stretch", floor_to("event_time", TIME_BUCKET_S))
        .selectExpr(
            "*",
            "event_time - lag(event_time) OVER (PARTITION BY ip, stretch ORDER BY event_time) AS gap",
        )
        .groupBy("ip", "stretch", "gap")
        .agg(
            F.expr("count(*) AS seconds"),
            F.expr("sum(requests - 1) AS repeats"),
            F.expr("max(event_time) AS last_time"),
        )
    )
    # Only a bucket's first active second has a null gap. Compute it from the latest event time in earlier buckets.
    window_spec = "PARTITION BY ip ORDER BY stretch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    gap = F.expr(f"coalesce(gap, last_time - max(last_time) OVER ({window_spec}))")
    return (
        bucket_gaps.withColumn("gap", gap)
        .selectExpr("ip", "stack(2, gap, seconds, 0L, repeats) AS (gap, times)")
        .filter("gap IS NOT NULL AND times > 0")
        .groupBy("ip", "gap")
        .agg(F.expr("sum(times) AS times"))
    )
