"""Registry of all predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from botsieve.plans import (
    blocklists,
    detection,
    estimates,
    ingestion,
    marking,
    networks,
    replays,
    reports,
    scoring,
    tuning,
)

QUERY_MODULES = (
    ingestion,
    detection,
    blocklists,
    marking,
    tuning,
    reports,
    estimates,
    networks,
    scoring,
    replays,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
