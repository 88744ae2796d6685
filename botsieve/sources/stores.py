"""Parquet tables whose writes are safe to retry after a failure.

Each write is staged in a hidden directory and committed by rename, so readers never see partial output. Like Spark's
streaming checkpoints, this requires atomic rename. Data is never overwritten. Each table allows one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.functions.times import HOUR_S, floor_to
from botsieve.schemas import column_names
from botsieve.session import observe
from botsieve.sources.versions import VersionedFolder, retire_folder


class StoredTable:
    """Parquet directory with an explicit schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = column_names(schema)

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self._scan([self.folder.path] if self.folder.exists() else [])

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in map(str.split, self.schema.split(","))
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .selectExpr(*self.columns)
        )


class LoadRange(NamedTuple):
    """An ``AppendTable`` subdirectory and the inclusive range of load IDs it contains."""

    name: str
    first: int
    last: int

    @property
    def is_merged(self) -> bool:
        """Whether this directory was produced by compaction."""
        return ".." in self.name


class AppendTable(StoredTable):
    """Append-only table of loads with increasing IDs, each stored in a ``load=N`` directory.

    Compaction merges consecutive loads into one ``load=M..N`` directory, which supersedes them as soon as it is
    committed. Any Parquet reader can read the table directory, except while a compaction is incomplete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def has_load(self, load: int) -> bool:
        """Return whether a load with this ID has been committed."""
        return self.folder.child(f"load={load}").exists() or any(
            compacted.first <= load <= compacted.last
            for compacted in self._folders("*..*")
        )

    def last_load(self) -> int | None:
        """Return the highest committed load ID, or None if there are no loads."""
        return max((load_dir.last for load_dir in self._folders()), default=None)

    def paths(self) -> list[str]:
        """Return the paths of the active load directories."""
        return [f"{self.folder.path}/{load_dir.name}" for load_dir in self._current()]

    def append(self, df: DataFrame, load: int, keep_empty: bool = True) -> None:
        """Append a load, skipping the write if its ID already exists."""
        if not self.has_load(load):
            self._write(df, f"load={load}", keep_empty)

    def read(
        self,
        partitions: Collection[object] | None = None,
        after_load: int | None = None,
    ) -> DataFrame:
        """Read the table. Both arguments prune directories to avoid listing their files.

        ``partitions`` selects values of the first partition column. ``after_load`` excludes loads up to and including
        that ID, unless they were compacted together with later loads.
        """
        names = [
            load_dir.name
            for load_dir in self._current()
            if after_load is None or load_dir.last > after_load
        ]
        if partitions is not None:
            active_names = set(names)
            partition_values = ",".join(map(str, partitions))
            partition_dirs = self.folder.find(
                f"load=*/{self.partition_by[0]}={{{partition_values}}}"
            )
            names = [
                name for name in partition_dirs if name.split("/")[0] in active_names
            ]
        return self._read_folders(names)

    def compact(self) -> None:
        """Compact loads added since the last compaction into a few files per partition, and retire superseded ones.

        A previously compacted directory is included only if it is no larger than the data selected so far. This keeps
        both the directory count and write amplification logarithmic.
        """
        selected_dirs, total_bytes = [], 0
        for load_dir in reversed(self._current()):
            dir_bytes = self.folder.child(load_dir.name).size_bytes()
            if load_dir.is_merged and (dir_bytes > total_bytes or not selected_dirs):
                break
            selected_dirs.append(load_dir)
            total_bytes += dir_bytes
        if selected_dirs:
            df = self._read_folders([load_dir.name for load_dir in selected_dirs]).hint(
                "rebalance", *self.partition_by
            )
            self._write(df, f"load={selected_dirs[-1].first}..{selected_dirs[0].last}")
        for superseded in sorted(set(self._folders()) - set(self._current())):
            retire_folder(self.folder, superseded.name)

    def _write(self, df: DataFrame, name: str, keep_empty: bool = True) -> None:
        df = df.selectExpr(*self.columns)
        if not keep_empty:
            df, observation = observe(df, count=F.count("*"))
        with self.folder.publishing(name) as staging_dir:
            df.write.parquet(
                staging_dir.path, partitionBy=list(self.partition_by) or None
            )
            if not keep_empty and not observation.get["count"]:
                staging_dir.remove()

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        return self._scan(
            [f"{self.folder.path}/{name}" for name in names], basePath=self.folder.path
        )

    def _folders(self, pattern: str = "*") -> list[LoadRange]:
        matches = (
            re.fullmatch(r"load=(-?\d+)(?:\.\.(-?\d+))?", name)
            for name in self.folder.find(f"load={pattern}")
        )
        return [
            LoadRange(match[0], int(match[1]), int(match[2] or match[1]))
            for match in matches
            if match
        ]

    def _current(self) -> list[LoadRange]:
        """Return the load directories not superseded by compaction, oldest first."""
        active_dirs: list[LoadRange] = []
        for load_dir in sorted(
            self._folders(), key=lambda d: (d.first, -d.last, not d.is_merged)
        ):
            if not active_dirs or load_dir.last > active_dirs[-1].last:
                active_dirs.append(load_dir)
        return active_dirs


class KeyedTable(AppendTable):
    """Merge-on-read table in which each load contains only one row per changed key.

    ``combine`` reduces a key's rows from multiple loads to a single row. It is applied on read, and compaction
    persists the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._combine = combine

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        df = super()._read_folders(names)
        return (
            self._combine(df) if len({name.split("/")[0] for name in names}) > 1 else df
        )


class HourlyTable(KeyedTable):
    """Large keyed table partitioned by the hour of ``time_column``, so that reads can prune to specific hours."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schema}, hour BIGINT",
            lambda df: self._with_hour(combine(df)),
            ["hour"],
        )
        self.time_column = time_column

    def append(self, df: DataFrame, load: int, keep_empty: bool = True) -> None:
        """Append a load after rebalancing it by hour, which splits skewed partitions."""
        super().append(self._with_hour(df).hint("rebalance", "hour"), load, keep_empty)

    def _with_hour(self, df: DataFrame) -> DataFrame:
        return df.withColumn("hour", floor_to(self.time_column, HOUR_S))


def get_distinct_hours(df: DataFrame, time_expr: str) -> list[int]:
    """Return the distinct hour start times, sorted. Collects one value per hour regardless of data volume."""
    return sorted(
        hour for (hour,) in df.select(floor_to(time_expr, HOUR_S)).distinct().collect()
    )


class SnapshotTable(StoredTable):
    """Versioned table in which each write is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._versions = VersionedFolder(spark, path)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._versions.numbers()

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write a snapshot as ``version`` (the next version by default), unless that version already exists."""
        if version not in self.versions():
            with self._versions.adding(version) as staging_dir:
                df.selectExpr(*self.columns).write.parquet(staging_dir.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a version below ``before``."""
        snapshot_dir = self._versions.newest(before)
        return self._scan([snapshot_dir.path] if snapshot_dir else [])


class ExpiringLog(StoredTable):
    """Append-only log partitioned by expiry time. Each row is written once, and readers skip expired partitions.

    Each load is stored under ``until=T``, where T is its expiry time rounded up to a multiple of ``SPAN_S``.
    """

    SPAN_S = 300

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._own_spans: set[int] = set()

    def append(self, df: DataFrame, load: int, expired_by: int) -> None:
        """Append a load unless it is empty or already exists."""
        expiry = expired_by + -expired_by % self.SPAN_S
        partition = self._span(expiry)
        if not partition.folder.exists():
            self._own_spans.add(expiry)
        partition.append(df, load, keep_empty=False)

    def read(self, live_at: int | None = None) -> DataFrame:
        """Read the log, pruning partitions that have expired by ``live_at`` if given. Some expired rows may remain.

        A directory of plain Parquet files from an external writer is read in full.
        """
        expiries = [
            int(name.removeprefix("until=")) for name in self.folder.find("until=*")
        ]
        if not expiries:
            return super().read()
        unexpired = (
            self._span(expiry)
            for expiry in expiries
            if live_at is None or expiry > live_at
        )
        return self._scan(
            [path for partition in unexpired for path in partition.paths()],
            basePath=self.folder.path,
        )

    def forget(self, expired_by: int) -> None:
        """Delete partitions that expire at or before ``expired_by``, but only those created by this instance."""
        for expiry in [expiry for expiry in self._own_spans if expiry <= expired_by]:
            self._span(expiry).folder.remove()
            self._own_spans.remove(expiry)

    def _span(self, expiry: int) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder.path}/until={expiry}", self.schema
        )
