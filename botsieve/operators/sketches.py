"""Compact traffic sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from botsieve.functions.counts import IS_CLICK, sum_columns
from botsieve.functions.times import HOUR_S, floor_to, utc_date, utc_hour
from botsieve.operators.joins import LookupTable
from botsieve.operators.windows import count_windows
from botsieve.rule import Rule

SKETCHES_PER_MERGE = 1000

VISITOR_SKETCHES = (
    "hour_start BIGINT, requests BIGINT, visitors BINARY, clickers BINARY"
)
# A HyperLogLog sketch with 2^15 registers takes at most 32 KB and has a standard error of 0.6 percent.
REGISTER_BITS = 15

BLOOM_FILTER = "block BIGINT, blocks BIGINT, words ARRAY<BIGINT>"
# 24 IPs per block of eight 64-bit words take about 3 bytes each, with a false positive rate of 1 in 4,000.
BLOOM_WORDS = 8
IPS_PER_BLOCK = 24
BLOCKS_PER_FILE = 1_000_000


def sketch_visitors(requests: DataFrame) -> DataFrame:
    """Build hourly HLL sketches of all IPs and of IPs that clicked. IPs are hashed because HLL skips empty strings."""
    return (
        _group_by_hour_and_salt(requests)
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(f"hll_sketch_agg(xxhash64(ip), {REGISTER_BITS}) AS visitors"),
            F.expr(
                f"hll_sketch_agg(if({IS_CLICK}, xxhash64(ip), NULL), {REGISTER_BITS}) AS clickers"
            ),
        )
        .groupBy("hour_start")
        .agg(
            *sum_columns("requests"),
            *(
                F.hll_union_agg(column).alias(column)
                for column in ("visitors", "clickers")
            ),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors and clickers per hour, per day and overall (``*``) from the hourly sketches."""
    periods = F.array(utc_hour("hour_start"), utc_date("hour_start"), F.lit("*"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *sum_columns("requests"),
            F.expr("hll_sketch_estimate(hll_union_agg(visitors)) AS visitors"),
            F.expr("hll_sketch_estimate(hll_union_agg(clickers)) AS clickers"),
        )
    )


def find_heavy_hitters(requests: DataFrame, k: int = 100) -> DataFrame:
    """Find the IPs and URLs with at least ``1 / k`` of an hour's requests, using frequent-items sketches.

    A sketch with ``16 * k`` counters never undercounts, and overcounts by less than a quarter of that threshold.
    There are therefore no false negatives, and any false positives are close to the threshold.
    """
    num_counters = 16 * k
    ip_sketch, url_sketch = (
        f"approx_top_k_accumulate({column}, {num_counters})" for column in ("ip", "url")
    )
    return (
        _group_by_hour_and_salt(requests)
        .agg(
            F.expr("count(*) AS hour_requests"),
            F.expr(f"{ip_sketch} AS ips"),
            F.expr(f"{url_sketch} AS urls"),
        )
        .selectExpr(
            "hour_start",
            "hour_requests",
            "stack(2, 'ip', ips, 'url', urls) AS (kind, sketch)",
        )
        .groupBy("hour_start", "kind")
        .agg(
            *sum_columns("hour_requests"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {2 * k})) AS (item, requests)"
        )
        .filter(f"item IS NOT NULL AND requests * {k} >= hour_requests")
        .select("hour_start", "kind", "item", "hour_requests", "requests")
    )


def compute_rate_quantiles(
    requests: DataFrame, rule: Rule, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute hourly quantiles of the request count per IP and window.

    Rates are small integers: ``n`` requests yield at most ``sqrt(2n)`` distinct values. Their histogram is
    therefore about as small as a quantile sketch, and is exact.
    """
    return (
        count_windows(requests, rule)
        .groupBy(floor_to("window_start", HOUR_S).alias("hour_start"), "requests")
        .count()
        .selectExpr(
            "hour_start",
            "requests",
            "sum(count) OVER (PARTITION BY hour_start ORDER BY requests) AS up_to",
            "sum(count) OVER (PARTITION BY hour_start) AS windows",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{permille}L' for permille in permilles)})) AS permille",
        )
        .filter("up_to * 1000 >= windows * permille")
        .groupBy("hour_start", "permille", "windows")
        .agg(F.expr("min(requests) AS rate"))
    )


def build_bloom_filter(known_ips: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter as a table. Each IP sets one bit in every word of one block."""
    num_blocks = known_ips.select("ip").distinct().count() // IPS_PER_BLOCK + 1
    words_sql = ", ".join(f"bit_or({mask})" for mask in _bloom_bits())
    return (
        known_ips.groupBy(F.expr(f"pmod(xxhash64(ip), {num_blocks}) AS block"))
        .agg(F.expr(f"{num_blocks}L AS blocks"), F.expr(f"array({words_sql}) AS words"))
        .repartition(math.ceil(num_blocks / BLOCKS_PER_FILE), "block")
    )


def probe_bloom_filter(rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is true for every IP in the filter and for rare false positives."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    all_bits_set = " AND ".join(
        f"(words[{i}] & {mask}) != 0" for i, mask in enumerate(_bloom_bits())
    )
    return (
        LookupTable(bloom_filter.select("block", "words"), "block")
        .join_to(rows.withColumn("block", F.pmod(F.xxhash64("ip"), num_blocks)))
        .withColumn("maybe_known", F.expr(f"words IS NOT NULL AND {all_bits_set}"))
        .drop("block", "words")
    )


def _group_by_hour_and_salt(requests: DataFrame) -> GroupedData:
    """Group by hour and salt for a two-stage aggregation, so no single task merges all of an hour's sketches."""
    salted = requests.withColumn(
        "share", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
    )
    return salted.groupBy(floor_to("event_time", HOUR_S).alias("hour_start"), "share")


def _bloom_bits() -> list[str]:
    """Return SQL for an IP's bit mask in each word, derived from consecutive six-bit slices of one hash."""
    return [
        f"shiftleft(1L, int(shiftright(xxhash64('bits', ip), {6 * i}) & 63))"
        for i in range(BLOOM_WORDS)
    ]
