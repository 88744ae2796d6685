"""Parse log lines and topic messages into typed requests.

There are two parsers. The JSON parser reads fields by name and decodes escapes. The positional parser, used by the
streaming detectors, strips punctuation and takes the first four values in order; it is more lenient about syntax, but
truncates URLs at commas and misassigns reordered fields. Neither raises an error on any input.

Nearly all records share one plain layout on which both parsers agree. These take a fast path that splits on quotes
and runs in about half the time of either parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions import records
from botsieve.operators.requests import filter_valid_requests

# Parser option for input that already consists of typed requests and needs no parsing.
TYPED = "typed"

REQUEST_FIELDS = ("ip", "event_time", "event_type", "url")
WORKING_COLUMNS = (
    "whole_text",
    "pieces",
    "plain_record",
    "odd_text",
    "tokens",
    "odd_record",
    "record",
)


def with_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add the request fields parsed from JSON text or bytes, and a rejection ``reason`` that is null only if valid."""
    parsed = _with_record(
        _parse_plain_records(df, text), records.parse_json_record("odd_text")
    )
    return parsed.withColumn("reason", records.json_rejection_reason("record")).drop(
        *WORKING_COLUMNS
    )


def with_positional_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add the request fields parsed by position from text or bytes. All four are null for malformed input."""
    tokenized = (
        _parse_plain_records(df, text)
        .withColumn("odd_text", records.remove_punctuation("odd_text"))
        .withColumn("tokens", records.split_positional_tokens("odd_text"))
    )
    return _with_record(tokenized, records.parse_positional_record("tokens")).drop(
        *WORKING_COLUMNS
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of JSON array log files into requests, dropping lines that are not valid requests."""
    parsed = with_json_fields(lines, records.strip_framing("line_text"))
    return parsed.filter("reason IS NULL").drop("line_text", "reason")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines`` with their ``reason``, excluding blank and framing-only lines."""
    text = records.strip_framing("line_text")
    parsed = with_json_fields(lines.filter(F.trim(text) != ""), text)
    return parsed.filter("reason IS NOT NULL").drop(*REQUEST_FIELDS)


def parse_messages(messages: DataFrame, parser: str = "positional") -> DataFrame:
    """Parse topic messages into requests. The ``id`` combines partition and offset, so it is stable across runs."""
    text = F.col("payload")
    if parser == "positional":
        requests = with_positional_fields(messages, text).filter(
            "event_time IS NOT NULL"
        )
    elif parser == "json":
        requests = with_json_fields(messages, text).filter("reason IS NULL")
    else:
        raise ValueError(f"parser must be 'positional' or 'json', not {parser!r}")
    return requests.selectExpr(
        "concat(partition_no, ':', msg_offset) AS id",
        "partition_no",
        "msg_offset",
        "arrived_at",
        *REQUEST_FIELDS,
    )


def extract_requests(stream: DataFrame, parser: str) -> DataFrame:
    """Parse topic messages into requests, or filter ``TYPED`` input to its valid requests."""
    return (
        filter_valid_requests(stream)
        if parser == TYPED
        else parse_messages(stream, parser)
    )


def compare_parsers(messages: DataFrame) -> DataFrame:
    """Return the messages that only one parser accepts, or for which the parsed values differ."""
    text = F.col("payload")
    request_struct = f"struct({', '.join(REQUEST_FIELDS)})"
    json_parsed = with_json_fields(messages, text).selectExpr(
        "partition_no",
        "msg_offset",
        "payload",
        f"if(reason IS NULL, {request_struct}, NULL) AS by_name",
    )
    comparison = with_positional_fields(json_parsed, text).selectExpr(
        "partition_no",
        "msg_offset",
        "by_name",
        f"if(event_time IS NOT NULL, {request_struct}, NULL) AS by_position",
    )
    return comparison.filter("by_name IS DISTINCT FROM by_position").selectExpr(
        "partition_no",
        "msg_offset",
        """CASE WHEN by_position IS NULL THEN 'json_only'
                WHEN by_name IS NULL THEN 'positional_only'
                ELSE 'values' END AS difference""",
    )


def _parse_plain_records(df: DataFrame, text: Column) -> DataFrame:
    """Add the fast-path ``plain_record``, or ``odd_text`` for fallback parsing, replacing invalid UTF-8 with U+FFFD."""
    return (
        df.withColumn("whole_text", text.cast("string"))
        .withColumn("pieces", records.split_plain_record("whole_text"))
        .withColumn("plain_record", records.plain_record("pieces"))
        .withColumn(
            "odd_text",
            F.expr("if(plain_record IS NULL, make_valid_utf8(whole_text), NULL)"),
        )
    )


def _with_record(df: DataFrame, fallback_record: Column) -> DataFrame:
    # The explode blocks predicate pushdown. Without it, Catalyst would inline the parsing into every downstream filter.
    record = "explode(array(coalesce(plain_record, odd_record))) AS record"
    event_time = "try_cast(record.eventTime AS BIGINT) AS event_time"
    return (
        df.withColumn("odd_record", fallback_record)
        .selectExpr("*", record)
        .selectExpr(
            "*", "record.ip", event_time, "record.eventType AS event_type", "record.url"
        )
    )
