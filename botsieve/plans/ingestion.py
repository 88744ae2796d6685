"""Parse raw log lines and messages into typed requests, and audit ingestion for data loss and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.batch.request_store import RequestStore
from botsieve.functions.records import strip_framing
from botsieve.functions.times import ARRIVAL_SECOND, MINUTE_S
from botsieve.operators import log_files, offsets, parsing
from botsieve.operators.requests import count_quality_issues_by_hour
from botsieve.session import create_scratch_dir
from botsieve.sources.feeds import split_by_period
from botsieve.sources.stores import SnapshotTable
from botsieve.sources.tables import (
    read_log_lines,
    read_messages,
    read_requests,
    read_table,
)

QUARANTINED_LINES = "file_name STRING, line_no BIGINT, reason STRING, line_text STRING"


def strip_log_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the array framing from each stored log line to get the message the collector would publish."""
    lines = read_table(spark, data_dir, "log_lines")
    return lines.select(
        "file_name", "line_no", strip_framing("line_text").alias("message")
    )


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bracketed log files into typed requests, line by line because the files are not valid JSON."""
    return parsing.parse_lines(read_log_lines(spark, data_dir)).select(
        "file_name", "line_no", *parsing.REQUEST_FIELDS
    )


def parse_messages_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a topic dump by field position to reproduce the input of the streaming detectors."""
    requests = parsing.parse_messages(read_messages(spark, data_dir), "positional")
    return requests.select("partition_no", "msg_offset", *parsing.REQUEST_FIELDS)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write rejected log lines and their rejection reasons to a quarantine table to avoid silent data loss."""
    table = SnapshotTable(
        spark, work_dir or create_scratch_dir(spark, "quarantine"), QUARANTINED_LINES
    )
    table.write(parsing.find_rejected_lines(read_log_lines(spark, data_dir)))
    return table.read()


def parser_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages for which positional and JSON parsing give different results."""
    return parsing.compare_parsers(read_messages(spark, data_dir))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log file for a missing opening or closing bracket, and count its valid lines."""
    return log_files.audit_files(read_log_lines(spark, data_dir))


def reshipped_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that were redelivered under a new name, which duplicates their requests."""
    return log_files.find_duplicate_files(read_table(spark, data_dir, "log_lines"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread messages per consumer group and partition."""
    messages = read_table(spark, data_dir, "topic_messages")
    return offsets.measure_lag(messages, read_table(spark, data_dir, "offset_commits"))


def request_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly data quality issues that distort detection: missing fields, bad timestamps and misspelt clicks."""
    return count_quality_issues_by_hour(read_table(spark, data_dir, "web_requests"))


def compact_request_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append requests in ten-minute batches, then compact each day's files without changing any rows."""
    store = RequestStore(spark, work_dir or create_scratch_dir(spark, "request-store"))
    for batch_id, requests in split_by_period(
        read_requests(spark, data_dir), ARRIVAL_SECOND, 10 * MINUTE_S
    ):
        store.append(requests, batch_id)
    store.table.compact()
    return store.read()
