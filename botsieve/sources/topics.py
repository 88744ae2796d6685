"""Message topics between the collector and the detectors. All stream rows in ``schemas.TOPIC_MESSAGES_SCHEMA``."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from botsieve.sources.feeds import ParquetFeed, Source


class KafkaTopic(Source):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed through to the connector.

    The ``partitions`` count is only needed when starting from explicit offsets that omit the highest partitions.
    """

    partition_column = "partition_no"
    # The per-trigger offset limit is split across all partitions with unread messages, so none is skipped.
    skips_partitions = False

    LATEST_OFFSET = -1
    FORMAT = "kafka"
    # A job without a checkpoint starts from the latest offsets.
    READ_DEFAULTS = {"startingOffsets": "latest", "groupIdPrefix": "bots-group"}
    WRITE_DEFAULTS = {"kafka.acks": "1", "kafka.linger.ms": "5"}

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.servers = servers
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.partitions = partitions

    def starting_at(
        self, offsets: Mapping[int, int], others_after_us: int | None
    ) -> "KafkaTopic":
        """Return this topic starting from the given offsets. Other partitions start at the broker's latest offset."""
        if not offsets:
            return self
        partition_ids = range(self.partitions or max(offsets) + 1)
        offsets_json = json.dumps(
            {self.name: {p: offsets.get(p, self.LATEST_OFFSET) for p in partition_ids}}
        )
        return KafkaTopic(
            self.spark,
            self.servers,
            self.name,
            {**self.options, "startingOffsets": offsets_json},
        )

    def end_offsets(self) -> dict[int, int]:
        """Return an empty mapping, since reads start from the latest offsets by default."""
        return {}

    def stream(self) -> DataFrame:
        """Stream the messages, using the Kafka timestamp as the arrival time."""
        options = {**self.READ_DEFAULTS, **self.options, "subscribe": self.name}
        return self.spark.readStream.load(format=self.FORMAT, **options).selectExpr(
            "bigint(partition) AS partition_no",
            "offset AS msg_offset",
            "timestamp AS arrived_at",
            "value AS payload",
        )

    def publisher(self, lines: DataFrame) -> DataStreamWriter:
        """Publish each ``message`` at least once. Messages have no key, so a large file causes no partition skew."""
        options = {**self.WRITE_DEFAULTS, **self.options, "topic": self.name}
        return (
            lines.selectExpr("message AS value")
            .writeStream.format(self.FORMAT)
            .options(**options)
        )


class FolderTopic(ParquetFeed):
    """A file-based substitute for a broker. Spark's file sink writes each message exactly once."""

    SCHEMA = "file_name STRING, landed_at TIMESTAMP, message STRING"

    def __init__(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> None:
        super().__init__(spark, path, self.SCHEMA, max_files)

    def publisher(self, lines: DataFrame) -> DataStreamWriter:
        """Publish each ``message`` with the name and landing time of its log file."""
        return (
            lines.select("file_name", "landed_at", "message")
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the messages, with one topic partition per published file and the log's landing time as arrival time."""
        published = super()._load(reader)
        return published.selectExpr(
            "shiftrightunsigned(xxhash64(_metadata.file_name), 1) AS partition_no",
            "_metadata.row_index AS msg_offset",
            "landed_at AS arrived_at",
            "binary(message) AS payload",
        )
