"""Arithmetic and formatting for epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

# The largest ten-digit epoch timestamp. Larger values are either in milliseconds or invalid.
MAX_EVENT_TIME = 9_999_999_999
# Earlier than any timestamp, with enough headroom to avoid overflow in arithmetic.
MIN_TIME_SENTINEL = -(2**60)

ARRIVAL_SECOND = "unix_seconds(arrived_at)"


def floor_to(seconds: str, step_s: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step_s``."""
    return F.expr(f"({seconds}) - pmod({seconds}, {step_s})")


def utc_date(seconds: str) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD`` in UTC."""
    return F.expr(f"string(date_from_unix_date(int(floor(({seconds}) / {DAY_S}))))")


def utc_hour(seconds: str) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD HH`` in UTC."""
    return F.substring_index(utc_time(seconds), ":", 1)


def utc_time(seconds: str) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    return F.expr(
        f"string(TIMESTAMP_NTZ'1970-01-01 00:00:00' + ({seconds}) * INTERVAL '1' SECOND)"
    )
