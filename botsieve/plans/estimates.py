"""Sketch-based approximate queries, for when exact results are too expensive to compute or store."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import sketches
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.session import create_scratch_dir
from botsieve.sources.stores import SnapshotTable
from botsieve.sources.tables import read_requests, read_table


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store hourly IP sketches and use them to estimate distinct visitors per hour, per day and overall."""
    sketch_table = SnapshotTable(
        spark,
        work_dir or create_scratch_dir(spark, "visitors"),
        sketches.VISITOR_SKETCHES,
    )
    sketch_table.write(sketches.sketch_visitors(read_requests(spark, data_dir)))
    return sketches.estimate_visitors(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs and URLs with at least one percent of an hour's requests, using bounded memory."""
    return sketches.find_heavy_hitters(read_requests(spark, data_dir))


def approx_rate_quantiles(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compute hourly quantiles of requests per IP and window, for comparison with the threshold."""
    return sketches.compute_rate_quantiles(read_requests(spark, data_dir), rule)


def approx_known_bot_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of all IPs ever blocked, and check the requesting IPs against it."""
    bloom_filter = SnapshotTable(
        spark,
        work_dir or create_scratch_dir(spark, "known-bots"),
        sketches.BLOOM_FILTER,
    )
    bloom_filter.write(
        sketches.build_bloom_filter(read_table(spark, data_dir, "blocklist_writes"))
    )
    ip_counts = (
        read_requests(spark, data_dir)
        .groupBy("ip")
        .count()
        .withColumnRenamed("count", "requests")
    )
    return sketches.probe_bloom_filter(ip_counts, bloom_filter.read())
