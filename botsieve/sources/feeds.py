"""Streaming source interface and a file source backed by a Parquet directory."""

import copy
import json
import logging
import math
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple, Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from botsieve.folders import Folder
from botsieve.functions.times import floor_to
from botsieve.schemas import ARRIVAL_COLUMNS, column_names
from botsieve.session import stage_as_parquet

log = logging.getLogger(__name__)


class Source(ABC):
    """Base class for streaming sources. Rows are read in arrival order, either globally or within each partition."""

    # Column that identifies a row's source partition, for sources whose partitions can lag behind each other.
    partition_column: str | None = None
    # Whether a partition with pending rows can be absent from a micro-batch.
    skips_partitions = True

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the source as a streaming DataFrame."""

    def backlog(self, checkpoint_dir: str) -> "Backlog | None":
        """Return the backlog caused by the micro-batch size limit for the checkpointed query, or None if unknown."""
        return None

    def in_order(self, checkpoint_dir: str) -> Self:
        """Return this source configured to preserve arrival order across micro-batches."""
        return self


class FileTimeRange(NamedTuple):
    """A file's modification time, and the min and max arrival times of its rows in epoch seconds."""

    modified_ms: int
    first: int
    last: int


class ParquetFeed(Source):
    """Parquet directory source. New files are read in modification time order, up to ``max_files`` per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_files: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_files = max_files
        columns = column_names(schema)
        self.arrival_column = next(
            (column for column in ARRIVAL_COLUMNS if column in columns), None
        )
        self.partition_column = "partition_no" if "partition_no" in columns else None
        self._wanted = "true"
        self._published_ms = 0

    def stream(self) -> DataFrame:
        """Stream rows from files as they arrive."""
        return self._load(file_stream_reader(self.spark, self.max_files)).filter(
            self._wanted
        )

    def deliver(self, df: DataFrame, num_files: int | None = None) -> None:
        """Append rows to the feed, writing one file per core by default."""
        self.publish(
            self.prepare(df, num_files or self.spark.sparkContext.defaultParallelism)
        )

    def prepare(self, df: DataFrame, num_files: int) -> list[Folder]:
        """Stage hidden files of similar size, range-partitioned by arrival time, and return them in order."""
        staging_dir = Folder(self.spark, self.path).make_temporary_child(
            f"_prepared-{uuid.uuid4().hex}"
        )
        # Also partition by the first two columns to avoid skew when many rows share a timestamp.
        df.repartitionByRange(
            num_files, self.arrival_column, *df.columns[:2]
        ).write.parquet(f"{staging_dir.path}/files")
        names = staging_dir.find("files/part-*")
        return [
            staging_dir.child(name)
            for name in sorted(names, key=lambda name: int(name.split("-")[1]))
        ]

    def publish(self, files: Sequence[Folder]) -> list[str]:
        """Publish staged files with increasing modification times to preserve their order, and return their paths."""
        return self._move_in_order(files, self.path)

    def publish_together(self, files: Sequence[Folder]) -> None:
        """Publish staged files atomically as a subdirectory.

        Otherwise a running query would trigger on the first file alone, leaving all but one core idle.
        """
        with Folder(self.spark, self.path).publishing(
            f"delivery-{uuid.uuid4().hex}"
        ) as staging_dir:
            staging_dir.make()
            self._move_in_order(files, staging_dir.path)

    def _move_in_order(self, files: Sequence[Folder], target_dir: str) -> list[str]:
        paths = []
        for file in files:
            self._published_ms = max(
                self._published_ms + 1, time.time_ns() // 1_000_000
            )
            file.set_modified(self._published_ms)
            paths.append(f"{target_dir}/{file.path.rpartition('/')[2]}")
            file.move_to(Folder(self.spark, paths[-1]))
        return paths

    def starting_at(
        self, offsets: Mapping[int, int], fallback_after_us: int | None
    ) -> Self:
        """Return a copy of this feed that starts at the given per-partition offsets.

        Partitions without an offset start after ``fallback_after_us``, or from the beginning if it is None.
        The bounds are literals, so predicate pushdown skips earlier row groups.
        """
        fallback_filters = [
            (
                f"partition_no NOT IN ({', '.join(map(str, offsets))})"
                if offsets
                else "true"
            )
        ]
        if fallback_after_us is not None:
            fallback_filters.append(
                f"arrived_at > timestamp_micros({fallback_after_us})"
            )
        offset_filters = (
            f"(partition_no = {partition} AND msg_offset >= {offset})"
            for partition, offset in offsets.items()
        )
        feed = copy.copy(self)
        feed._wanted = " OR ".join(
            [*offset_filters, f"({' AND '.join(fallback_filters)})"]
        )
        return feed

    def end_offsets(self) -> dict[int, int]:
        """Return the current end offset (last offset + 1) of each partition."""
        offsets_df = (
            self._load(self.spark.read)
            .groupBy("partition_no")
            .agg(F.expr("max(msg_offset) + 1"))
        )
        return dict(offsets_df.collect())

    def listing(self) -> list[str]:
        """List the URIs of the files currently in the feed."""
        return self._load(self.spark.read).inputFiles()

    def spans(self, paths: Collection[str]) -> dict[str, FileTimeRange]:
        """Return the time range of each non-empty file in ``paths``, scanning only the arrival time column."""
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        arrivals_df = df.selectExpr(
            "_metadata.file_path AS uri",
            "unix_millis(_metadata.file_modification_time) AS modified_ms",
            f"bigint({self.arrival_column}) AS second",
        )
        file_stats = (
            arrivals_df.groupBy("uri", "modified_ms")
            .agg(F.min("second"), F.max("second"))
            .collect()
        )
        return {
            _strip_uri_scheme(uri): FileTimeRange(*span) for uri, *span in file_stats
        }

    def backlog(self, checkpoint_dir: str) -> "Backlog | None":
        return None if self.max_files is None else Backlog(self, checkpoint_dir)

    def in_order(self, checkpoint_dir: str) -> Self:
        """Return this feed with ``max_files`` raised until files that overlap in time share a micro-batch."""
        if self.max_files is None:
            return self
        # Files with the same modification time can be read in any order, so assume the worst case.
        pending_spans = sorted(
            Backlog(self, checkpoint_dir).spans(),
            key=lambda span: (span.modified_ms, -span.first),
        )
        feed = copy.copy(self)
        while not _preserves_arrival_order(pending_spans, feed.max_files):
            feed.max_files *= 2
        if feed.max_files != self.max_files:
            log.warning(
                "the files in %s are not in order of arrival; reading %d at once",
                self.path,
                feed.max_files,
            )
        return feed

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # A glob character in a file name makes Spark list a micro-batch's files multiple times. Spark only
        # deduplicates them with recursive file lookup or Hive-style partition directories.
        has_partitions = bool(Folder(self.spark, self.path).find("*=*"))
        return reader.schema(self.schema).parquet(
            self.path, recursiveFileLookup=not has_partitions
        )


class Backlog:
    """Tracks the feed files a query has not consumed yet. Like Spark's file source, it keeps one entry per file."""

    def __init__(self, feed: ParquetFeed, checkpoint_dir: str) -> None:
        self._feed = feed
        self._source_log = Folder(feed.spark, f"{checkpoint_dir}/sources/0")
        self._log_position = -1
        self._taken: set[str] = set()
        self._spans: dict[str, FileTimeRange | None] = {}

    def spans(self) -> list[FileTimeRange]:
        """Return the time range of each pending file. Ranges are computed once per file and cached."""
        self._follow_log()
        pending_files = {
            key: uri
            for uri in self._feed.listing()
            if (key := _strip_uri_scheme(uri)) not in self._taken
        }
        if new_uris := [
            uri for key, uri in pending_files.items() if key not in self._spans
        ]:
            self._spans |= self._feed.spans([unquote(uri) for uri in new_uris])
        self._spans = {key: self._spans.get(key) for key in pending_files}
        return [span for span in self._spans.values() if span]

    def _follow_log(self) -> None:
        """Update the set of consumed files from Spark's file source log.

        Each micro-batch's files are logged as JSON lines after a header. A ``.compact`` file lists all files so far.
        """
        log_files = (
            (int(name.split(".")[0]), name) for name in self._source_log.find("[0-9]*")
        )
        new_log_files = sorted(
            (entry for entry in log_files if entry[0] > self._log_position),
            reverse=True,
        )
        for batch_id, name in new_log_files:
            entries = self._source_log.read_file(name).splitlines()[1:]
            self._taken.update(
                _strip_uri_scheme(json.loads(entry)["path"]) for entry in entries
            )
            self._log_position = max(self._log_position, batch_id)
            if name.endswith(".compact"):
                break


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader that never skips old files and reads up to ``max_files`` per micro-batch (default all)."""
    # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def split_by_time(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into at most ``num_splits`` consecutive time ranges.

    ``column`` must contain non-null timestamps or epoch seconds.
    """
    min_time, max_time = df.selectExpr(
        f"bigint(min({column}))", f"bigint(max({column}))"
    ).first()
    if min_time is None:
        return [df]
    period_s = math.ceil((max_time - min_time + 1) / num_splits)
    time_type = df.schema[column].dataType.simpleString()
    return [
        df.filter(
            f"{column} >= {time_type}({start}) AND {column} < {time_type}({start + period_s})"
        )
        for start in range(min_time, max_time + 1, period_s)
    ]


def split_by_period(
    df: DataFrame, time_expr: str, period_s: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the start time and rows of each non-empty period.

    The input is staged once, partitioned by period, so each result scans only its own files.
    """
    staged_df = stage_as_parquet(
        df.withColumn("load", floor_to(time_expr, period_s)).hint("rebalance", "load"),
        "load",
    )
    for (period_start,) in sorted(staged_df.select("load").distinct().collect()):
        yield period_start, staged_df.filter(f"load = {period_start}").drop("load")


def _strip_uri_scheme(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _preserves_arrival_order(
    spans: Sequence[FileTimeRange], files_per_batch: int
) -> bool:
    batches = [
        spans[start : start + files_per_batch]
        for start in range(0, len(spans), files_per_batch)
    ]
    bounds = [
        ts
        for batch in batches
        for ts in (min(span.first for span in batch), max(span.last for span in batch))
    ]
    return bounds == sorted(bounds)
