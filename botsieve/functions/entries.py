"""Expressions that format and parse the string fields of blocklist entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.times import utc_time

# Format of the summary stored for each bot set member, and the regex that parses it. The format is not JSON.
SUMMARY_FORMAT = "{ip: %s, clickRate: %d, transitionsRate: %d, requestsCount: %d}"
SUMMARY_PATTERN = r"\A\{ip: ([^,]+), clickRate: ([0-9]{1,9}), transitionsRate: ([0-9]{1,9}), requestsCount: ([0-9]{1,9})\}\z"
SUMMARY_COUNTS = ("clicks", "transitions", "requests")

# Window format used by the shared blocklist: [2024-10-26 21:00:50.0,2024-10-26 21:01:00.0]
WINDOW_FORMAT = "[%s.0,%s.0]"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
WINDOW_PATTERN = rf"\A\[({TIMESTAMP_PATTERN})\.0,{TIMESTAMP_PATTERN}\.0\]\z"


def format_summary() -> Column:
    """Format ``ip`` and the three count columns as a summary string."""
    return F.format_string(SUMMARY_FORMAT, "ip", *SUMMARY_COUNTS)


def is_valid_summary(text: str) -> Column:
    """Return whether the text is a well-formed summary. The result is never null."""
    return F.expr(f"coalesce({text} RLIKE r'{SUMMARY_PATTERN}', false)")


def parse_summary(text: str) -> list[Column]:
    """Extract ``ip`` and the three count columns from a well-formed summary."""
    counts = [
        F.regexp_extract(text, SUMMARY_PATTERN, group).try_cast("bigint").alias(name)
        for group, name in enumerate(SUMMARY_COUNTS, start=2)
    ]
    return [F.regexp_extract(text, SUMMARY_PATTERN, 1).alias("ip"), *counts]


def window_text(start: str, window_s: int) -> Column:
    """Serialize the window starting at the given epoch second using ``WINDOW_FORMAT``."""
    return F.format_string(
        WINDOW_FORMAT, utc_time(start), utc_time(f"{start} + {window_s}")
    )


def parse_window_start(text: str) -> Column:
    """Return a serialized window's start in epoch seconds, or null if it is malformed or not a valid timestamp."""
    start = f"nullif(regexp_extract({text}, r'{WINDOW_PATTERN}', 1), '')"
    return F.expr(f"unix_seconds(try_cast({start} || 'Z' AS TIMESTAMP))")
