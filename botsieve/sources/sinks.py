"""Streaming sinks for marked requests."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from botsieve.schemas import MARKED_REQUESTS_SCHEMA, column_names


class MarkedSink(Protocol):
    """Persistent table matching ``schemas.MARKED_REQUESTS_SCHEMA``. The default sink is ``stores.AppendTable``."""

    def append(self, df: DataFrame, load: int) -> None:
        """Write rows under the given load ID. Idempotent: retrying a load creates no duplicates."""

    def read(self) -> DataFrame:
        """Read all stored rows."""


class CassandraSink:
    """Sink for a Cassandra table with primary key ``id``. Requires the ``spark-cassandra-connector`` package."""

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.options = {**(options or {}), "keyspace": keyspace, "table": table}

    def append(self, df: DataFrame, load: int) -> None:
        """Upsert a load by ``id``. Request IDs are stable across reprocessing, so retries are idempotent."""
        df.select(*column_names(MARKED_REQUESTS_SCHEMA)).write.save(
            format=self.FORMAT, mode="append", **self.options
        )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.spark.read.load(format=self.FORMAT, **self.options)
