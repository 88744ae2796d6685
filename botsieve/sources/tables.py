"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from botsieve import schemas
from botsieve.operators.blocklist import entries_from_writes
from botsieve.operators.labels import get_latest_labels
from botsieve.operators.requests import filter_valid_requests
from botsieve.rule import Rule

TABLE_SCHEMAS = {
    "web_requests": schemas.WEB_REQUESTS_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "blocklist_writes": schemas.BLOCKLIST_WRITES_SCHEMA,
    "bot_set_writes": schemas.BOT_SET_WRITES_SCHEMA,
    "ip_labels": schemas.IP_LABELS_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests that have an IP address and a valid event time."""
    return filter_valid_requests(read_table(spark, data_dir, "web_requests"))


def read_blocklist_entries(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    """Read all writes to the shared blocklist as typed entries."""
    return entries_from_writes(read_table(spark, data_dir, "blocklist_writes"), rule)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest label for each IP that has a conclusive verdict."""
    return get_latest_labels(read_table(spark, data_dir, "ip_labels"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic dump, repartitioned if needed for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "topic_messages"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines, repartitioned if needed for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "log_lines"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Inputs with enough splits are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
