"""SparkSession setup and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from botsieve.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint small DataFrames in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans, so cache the generated code and share it across a job's sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "botsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that replace cluster-scale parallelism with one task per core. Empty outside local mode."""
    keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    return (
        dict.fromkeys(keys, str(spark.sparkContext.defaultParallelism))
        if is_local(spark)
        else {}
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary directory that is
    deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = (
            Folder(spark, tempfile.gettempdir())
            .make_temporary_child(f"botsieve-{uuid.uuid4().hex}")
            .path
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that is deleted on application exit."""
    return (
        Folder(spark, get_shared_dir(spark))
        .make_temporary_child(f"{prefix}-{uuid.uuid4().hex}")
        .path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage to truncate its lineage and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the first action on the returned DataFrame computes, avoiding an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        ),
        observation,
    )


def stage_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet to enable data skipping and accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'staged')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
