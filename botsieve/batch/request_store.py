"""The permanent table of typed requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.times import utc_date
from botsieve.sources.stores import AppendTable

DATED_REQUESTS_SCHEMA = "request_id BIGINT, ip STRING, event_time BIGINT, event_type STRING, url STRING, event_date STRING"


class RequestStore:
    """Requests partitioned by UTC event date and retained indefinitely."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(
            spark, path, DATED_REQUESTS_SCHEMA, partition_by=["event_date"]
        )

    def append(self, requests: DataFrame, load: int) -> None:
        """Append a load. No-op if the load was already written, even if it has since been compacted."""
        self.table.append(
            requests.withColumn("event_date", utc_date("event_time")), load
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the requests for the given ``YYYY-MM-DD`` dates, or for all dates by default."""
        return self.table.read(dates)
