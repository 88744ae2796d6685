"""Compaction for the tables that the jobs write."""

from pyspark.sql import SparkSession

from botsieve.batch.marked import CorrectableMarks
from botsieve.batch.window_counts import WindowCountTable
from botsieve.folders import Folder
from botsieve.sources.stores import AppendTable, KeyedTable
from botsieve.sources.versions import RETIRED_DIR, VersionedFolder
from botsieve.streaming.aggregates import (
    SLIDING_WINDOWS_SCHEMA,
    WINDOW_COUNTS_SCHEMA,
    create_update_log,
)
from botsieve.streaming.scoring import MINUTE_SCORES_SCHEMA

# Maximum depth at which to search for tables under a job directory.
MAX_TABLE_DEPTH = 3


def compact_tables(spark: SparkSession, path: str) -> list[str]:
    """Compact one table, or every table in a job directory, and return their paths. Run it while the job is stopped.

    Merges loads and retires superseded versions without changing rows or deleting files. It is safe to interrupt at
    any point; a rerun completes the remaining work.
    """
    root = Folder(spark, path)
    append_paths = _find_dirs_containing(root, "load=*")
    versioned_paths = _find_dirs_containing(root, "v[0-9]*")
    for table_path in append_paths:
        if table := _open_append_table(spark, table_path):
            table.compact()
    for table_path in versioned_paths:
        VersionedFolder(spark, table_path).retire_superseded()
    return sorted({*append_paths, *versioned_paths})


def _find_dirs_containing(root: Folder, pattern: str) -> list[str]:
    matches = (
        path
        for depth in range(MAX_TABLE_DEPTH + 1)
        for path in root.find("*/" * depth + pattern)
    )
    parents = {tuple(path.split("/")[:-1]) for path in matches}
    return sorted(
        "/".join([root.path, *parts])
        for parts in parents
        if not {RETIRED_DIR, "checkpoint"} & set(parts)
    )


def _open_append_table(spark: SparkSession, path: str) -> AppendTable | None:
    """Open an append table, inferring its schema and partitioning from its files. Return None if it has no files."""
    folder = Folder(spark, path)
    files = folder.find("load=*/*.parquet") or folder.find("load=*/*=*")
    if not files:
        return None
    name, is_partitioned, _ = files[0].split("/")[1].partition("=")
    partition_by = [name] if is_partitioned else []
    dtypes = spark.read.parquet(f"{path}/{files[0]}").dtypes + [
        (column, "string") for column in partition_by
    ]
    inferred = AppendTable(spark, path, ", ".join(map(" ".join, dtypes)), partition_by)
    return next(
        (
            table
            for table in _keyed_table_candidates(spark, path)
            if table.columns == inferred.columns
        ),
        inferred,
    )


def _keyed_table_candidates(spark: SparkSession, path: str) -> list[KeyedTable]:
    """Return one candidate per keyed table type. These are identified by their columns and need rows merged by key."""
    update_logs = [
        create_update_log(spark, path, schema)
        for schema in (
            WINDOW_COUNTS_SCHEMA,
            SLIDING_WINDOWS_SCHEMA,
            MINUTE_SCORES_SCHEMA,
        )
    ]
    return [
        CorrectableMarks(spark, path).table,
        WindowCountTable(spark, path).table,
        *update_logs,
    ]
