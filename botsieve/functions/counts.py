"""Aggregate expressions for the request, click and transition counts used by every detector."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only an exact match counts as a click. Every other event type, including null, is a transition.
IS_CLICK = "(event_type <=> 'click')"

COUNT_COLUMNS = ("requests", "clicks", "transitions")


def request_counts() -> list[Column]:
    """Return aggregate expressions that count ``requests``, ``clicks`` and ``transitions`` per group."""
    return [
        F.expr("count(*) AS requests"),
        F.expr(f"count_if({IS_CLICK}) AS clicks"),
        F.expr(f"count(*) - count_if({IS_CLICK}) AS transitions"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum the given columns, preserving their names."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
