"""Text log file sources. Each returns one row per line, with ``file_name``, ``landed_at`` and ``line_text``."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from botsieve.sources.feeds import Source, file_stream_reader


class LogFolder(Source):
    """Landing directory for completed web server log files. ``landed_at`` is the file's modification time."""

    def __init__(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_files = max_files

    def read(self) -> DataFrame:
        """Read the lines of all files currently in the directory."""
        return self._lines(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream lines from files as they arrive."""
        return self._lines(file_stream_reader(self.spark, self.max_files))

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path, recursiveFileLookup=True).selectExpr(
            # Spark returns a URI-encoded file name. Escape "+" so that url_decode does not turn it into a space.
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_modification_time AS landed_at",
            "value AS line_text",
        )


class LogArchive(LogFolder):
    """Log files stored as ``log=<landing time in microseconds>_<name>/*.txt``.

    Unlike a modification time, the path is preserved on copy. The layout also lets a large log span several part files.
    """

    def deliver(self, lines_df: DataFrame) -> None:
        """Append log files built from numbered lines. Large files are split across multiple write tasks."""
        num_partitions = max(
            lines_df.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
        )
        logs_df = (
            lines_df.withColumn(
                "log", F.expr("concat(unix_micros(landed_at), '_', file_name)")
            )
            .repartitionByRange(num_partitions, "log", "line_no")
            .sortWithinPartitions("log", "line_no")
        )
        logs_df.select("log", "line_text").write.mode("append").partitionBy("log").text(
            self.path
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema("value STRING, log STRING")
            .text(self.path)
            .selectExpr(
                "substring(log, instr(log, '_') + 1) AS file_name",
                "timestamp_micros(bigint(substring_index(log, '_', 1))) AS landed_at",
                "value AS line_text",
            )
        )
