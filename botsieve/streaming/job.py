"""Base class and runners for streaming jobs. Each job has its own directory and runs in live or catch-up mode."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.folders import Folder
from botsieve.session import default_settings, get_local_settings
from botsieve.sources.feeds import Source

STREAM_SETTINGS = {
    # A micro-batch is only cached for seconds. Compressing it would cost nearly as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep state in RocksDB rather than on the heap, and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables.

    Outputs are keyed by micro-batch ID, which makes writes idempotent across restarts. The checkpoint and tables must
    therefore stay in sync, so they share one directory.
    """

    # Default Spark settings for this job's query. Values set explicitly on the session take precedence.
    settings: Mapping[str, str] = {}
    # Whether micro-batches must be processed in arrival order, because each one advances the job's clock.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without setting a trigger or checkpoint location."""

    def run(
        self, source: Source, every_s: int | None = None, end_of_input: bool = False
    ) -> None:
        """Start or resume the query and block. Trigger every ``every_s`` seconds, or by default catch up and stop.

        A job may buffer rows whose result depends on later input. Set ``end_of_input`` to flush those rows as well.
        """
        run_concurrently([(self, source)], every_s, end_of_input)

    def start(self, source: Source, every_s: int | None = None) -> StreamingQuery:
        """Start or resume the query without blocking."""
        self._refuse_tables_without_checkpoint()
        trigger = (
            {"availableNow": True}
            if every_s is None
            else {"processingTime": f"{every_s} seconds"}
        )
        source = source.in_order(self.checkpoint) if self.needs_order else source
        with default_settings(self.spark, {**STREAM_SETTINGS, **self.settings}):
            writer = self.writer(source.stream()).queryName(
                f"{type(self).__name__} in {self.folder}"
            )
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def on_idle(self) -> None:
        """Hook called once the job has caught up, and repeatedly while a live run has no input."""
        return

    def finish(self) -> None:
        """Hook called once the job has caught up and the input has ended."""
        return

    def _refuse_tables_without_checkpoint(self) -> None:
        """Raise if tables have no checkpoint: batch IDs would restart at zero and writes be skipped as duplicates."""
        job_dir = Folder(self.spark, self.folder)
        if not Folder(self.spark, self.checkpoint).exists() and job_dir.find(
            "*/{load=,until=,batch=,v}[0-9]*"
        ):
            raise RuntimeError(
                f"{self.folder} holds tables but no checkpoint; restore it, or use a new job folder"
            )


Stages = Sequence[tuple[StreamJob, Source]]


def run_concurrently(
    stages: Stages, every_s: int | None = None, end_of_input: bool = False
) -> None:
    """Run jobs concurrently: live until one terminates or fails, or without ``every_s`` until all have caught up.

    With ``end_of_input``, the jobs are finalized in the given order.
    """
    spark = stages[0][0].spark
    with default_settings(spark, get_local_settings(spark)):
        with side_by_side(stages, every_s) as queries:
            if every_s is not None:
                _monitor_queries(
                    dict(zip((job for job, _ in stages), queries, strict=True))
                )
                return
            for query in queries:
                query.awaitTermination()
        for job, _ in stages:
            job.on_idle()
            if end_of_input:
                job.finish()


@contextmanager
def side_by_side(
    stages: Stages, every_s: int | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start and yield the jobs' queries, and stop them all on exit."""
    spark = stages[0][0].spark
    queries = []
    with default_settings(spark, get_local_settings(spark)):
        try:
            for job, source in stages:
                queries.append(job.start(source, every_s))
            yield queries
        finally:
            for query in queries:
                query.stop()


def _monitor_queries(queries: Mapping[StreamJob, StreamingQuery]) -> None:
    while not any(query.awaitTermination(timeout=1) for query in queries.values()):
        for job, query in queries.items():
            if query.lastProgress is not None and not query.status["isDataAvailable"]:
                job.on_idle()
