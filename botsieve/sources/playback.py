"""Replay a stored table into a streaming source directory, unchanged and in arrival order."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from botsieve.folders import Folder
from botsieve.session import create_scratch_dir
from botsieve.sources.feeds import ParquetFeed, split_by_time
from botsieve.sources.logs import LogArchive
from botsieve.sources.tables import TABLE_SCHEMAS, read_table

MICRO_BATCHES_SETTING = "spark.botsieve.replayMicroBatches"
# Spark's watermark takes effect from the third micro-batch on.
MIN_MICRO_BATCHES = 4
MAX_ROWS_PER_FILE = 250_000
MIN_ROWS_PER_FILE = 10_000
# The job is stopped between deliveries and restarted from its checkpoint.
NUM_DELIVERIES = 2


class TableReplay:
    """Replays a table as files in ``feed``. Each micro-batch reads at most one file of bounded size per core."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        min_batches: int = MIN_MICRO_BATCHES,
    ) -> None:
        df = read_table(spark, data_dir, table)
        row_count = df.count()
        min_batches = int(spark.conf.get(MICRO_BATCHES_SETTING, str(min_batches)))
        self.micro_batches = max(min_batches, _count_required_batches(spark, row_count))
        max_files_by_size = max(
            1, row_count // (self.micro_batches * MIN_ROWS_PER_FILE)
        )
        files_per_batch = min(spark.sparkContext.defaultParallelism, max_files_by_size)
        self.feed = ParquetFeed(
            spark,
            create_scratch_dir(spark, "feed"),
            TABLE_SCHEMAS[table],
            max_files=files_per_batch,
        )
        self._files = self.feed.prepare(df, self.micro_batches * files_per_batch)

    def deliveries(self, num_deliveries: int = NUM_DELIVERIES) -> Iterator[list[str]]:
        """Publish the files in ``num_deliveries`` chunks, yielding the published paths after each."""
        chunk_size = self.feed.max_files * math.ceil(
            self.micro_batches / num_deliveries
        )
        for i in range(num_deliveries):
            yield self.feed.publish(self._files[i * chunk_size : (i + 1) * chunk_size])

    def timetable(self) -> Iterator[tuple[int, list[Folder]]]:
        """Yield each micro-batch's latest arrival time (epoch seconds) and its unpublished files."""
        for start in range(0, len(self._files), self.feed.max_files):
            files = self._files[start : start + self.feed.max_files]
            if spans := self.feed.spans([file.path for file in files]):
                yield max(span.last for span in spans.values()), files


def deliver_logs(lines_df: DataFrame, archive: LogArchive) -> Iterator[bool]:
    """Replay stored lines as log files one period at a time, yielding after each whether it was the last."""
    period_dfs = split_by_time(
        lines_df,
        "landed_at",
        max(
            NUM_DELIVERIES,
            _count_required_batches(lines_df.sparkSession, lines_df.count()),
        ),
    )
    for period_df in period_dfs:
        archive.deliver(period_df)
        yield period_df is period_dfs[-1]


def _count_required_batches(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count / (spark.sparkContext.defaultParallelism * MAX_ROWS_PER_FILE)
    )
