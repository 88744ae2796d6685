"""Jobs that process requests by arrival batch, independent of Spark's micro-batch boundaries."""

import logging
import threading
import time
import uuid
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.folders import Folder
from botsieve.functions.times import ARRIVAL_SECOND, MIN_TIME_SENTINEL, HOUR_S, floor_to
from botsieve.operators.requests import MAX_BROADCAST_BATCHES
from botsieve.schemas import column_names
from botsieve.session import observe
from botsieve.sources.feeds import Backlog, Source
from botsieve.sources.versions import JsonStateStore
from botsieve.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Up to this many rows, a single task is faster than a shuffle across several.
MAX_SINGLE_TASK_ROWS = 20_000


@dataclass(frozen=True)
class Patience:
    """Limits on how long a job waits for input that may never arrive.

    Attributes:
        max_lag_s: How far an idle partition may lag behind the others before the job stops waiting for it.
        idle_s: If set, a running job flushes its buffer after this many seconds without input.
    """

    max_lag_s: int = HOUR_S
    idle_s: int | None = None


@dataclass(frozen=True)
class BatchRange:
    """Complete arrival batches from ``first`` to ``last``, processed as one step. ``number`` is stable on retry."""

    number: int
    requests: DataFrame
    first: int
    last: int
    few_batches: bool


class BufferedBatch(NamedTuple):
    """Metadata of a buffered micro-batch: first and last arrival batch, row count, and first unprocessed batch."""

    first: int
    last: int
    rows: int
    undecided_from: int = MIN_TIME_SENTINEL


@dataclass(frozen=True)
class JobProgress:
    """A job's ingestion and processing progress. All times are batch start times.

    Attributes:
        micro_batch: ID of the last ingested micro-batch.
        held: Buffered micro-batches with unprocessed rows, keyed by folder name.
        reached: Latest arrival batch of each partition that the job still waits for.
        complete_before: Batches before this one are ready to process. Any still buffered belong to an unfinished step.
        steps: Number of completed steps.
        stragglers: Number of late rows that arrived for already processed batches.
    """

    micro_batch: int = -1
    held: dict[str, BufferedBatch] = field(default_factory=dict)
    reached: dict[str, int] = field(default_factory=dict)
    complete_before: int = MIN_TIME_SENTINEL
    steps: int = 0
    stragglers: int = 0


class ArrivalBatchJob(StreamJob):
    """Passes complete arrival batches to ``decide`` in order.

    Each micro-batch is parsed once and buffered in a folder. An arrival batch is complete once every partition and
    every unread backlog file is past it. Until then it stays buffered, even across restarts, unless ``finish`` signals
    the end of input. Results therefore do not depend on micro-batch size limits or on when the job is stopped.

    Late rows for an already processed batch are not dropped: they are processed as a separate batch and reported.
    """

    # Schema of the requests passed to decide().
    schema = "batch_start BIGINT, ip STRING, event_time BIGINT, event_type STRING"
    # False for jobs that evaluate each row independently and buffer rows for another reason.
    needs_whole_batches = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_s: int,
        patience: Patience = Patience(),
    ) -> None:
        super().__init__(spark, folder)
        self.batch_s = batch_s
        self.patience = patience
        self._note = JsonStateStore(spark, f"{folder}/progress")
        self.progress = self._load()
        self._held = Folder(spark, f"{folder}/held")
        self._own_held: set[str] = set()
        self._source: Source | None = None
        self._backlog: Backlog | None = None
        self._one_step_at_a_time = threading.RLock()
        self._last_input = time.monotonic()

    @abstractmethod
    def requests(self, stream: DataFrame) -> DataFrame:
        """Extract requests from the input stream, including ``arrived_at`` and the source's partition column."""

    @abstractmethod
    def decide(self, step: BatchRange) -> None:
        """Process a step. Implementations must read state from before ``step.number`` and write under that number."""

    def announce(self, complete_before: int | None) -> None:
        """Hook called once all batches before ``complete_before`` are processed, or with None at the end of input."""

    def has_earlier_output(self) -> bool:
        """Return whether a previous run left data in this job's output locations."""
        return bool(Folder(self.spark, self.checkpoint).find("commits/[0-9]*"))

    def first_incomplete(self) -> int:
        """Return the start of the earliest batch that can still receive input."""
        unread = (
            [span.first - span.first % self.batch_s for span in self._backlog.spans()]
            if self._backlog
            else []
        )
        return min(
            [*self.progress.reached.values(), *unread], default=MIN_TIME_SENTINEL
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = self.requests(stream).withColumn(
            "batch_start", floor_to(ARRIVAL_SECOND, self.batch_s)
        )
        partition = f"string({self._source.partition_column or 0}) AS source_partition"
        return requests.selectExpr(
            *column_names(self.schema), partition
        ).writeStream.foreachBatch(self._on_micro_batch)

    def start(self, source: Source, every_s: int | None = None) -> StreamingQuery:
        self._refuse_tables_without_checkpoint()
        self._source, self._backlog = source, source.backlog(self.checkpoint)
        self.progress = self._load()
        if self.progress.micro_batch < 0 and self.has_earlier_output():
            raise RuntimeError(
                f"{self.folder} has no progress, so its steps would repeat the numbers of stored ones"
            )
        self._run_due_step()
        self.announce(self.progress.complete_before)
        self._last_input = time.monotonic()
        return super().start(source, every_s)

    def finish(self) -> None:
        """Process all buffered batches and signal the end of input."""
        self.decide_before(self.end_of_held())
        self.announce(None)

    def on_idle(self) -> None:
        with self._one_step_at_a_time:
            if (
                self.patience.idle_s is not None
                and time.monotonic() - self._last_input > self.patience.idle_s
            ):
                self.decide_before(self.end_of_held())

    def end_of_held(self) -> int:
        """Return the exclusive end time of the last buffered batch."""
        return max(
            (entry.last + self.batch_s for entry in self.progress.held.values()),
            default=MIN_TIME_SENTINEL,
        )

    def decide_before(self, batch_start: int) -> None:
        """Process buffered batches before ``batch_start``, saving the cutoff first so a restart replays the step."""
        with self._one_step_at_a_time:
            self._run_due_step()
            if batch_start > self.progress.complete_before:
                self._save(replace(self.progress, complete_before=batch_start))
                self._run_due_step()
                self.announce(batch_start)

    def _on_micro_batch(self, df: DataFrame, micro_batch: int) -> None:
        with self._one_step_at_a_time:
            if micro_batch > self.progress.micro_batch:
                self.progress = self._hold(df, micro_batch)
                complete_before = max(
                    self.progress.complete_before, self.first_incomplete()
                )
                self._save(replace(self.progress, complete_before=complete_before))
                self._run_due_step()
                self.announce(complete_before)
            self._last_input = time.monotonic()

    def _hold(self, df: DataFrame, micro_batch: int) -> JobProgress:
        """Buffer a micro-batch and return the updated progress."""
        progress = self.progress
        df, metrics = observe(
            df,
            first=F.min("batch_start"),
            last=F.max("batch_start"),
            count=F.count("*"),
            stragglers=F.count_if(F.col("batch_start") < progress.complete_before),
        )
        name = f"{micro_batch}-{uuid.uuid4().hex}"
        df.write.parquet(self._held.child(name).path)
        self._own_held.add(name)
        first, last, row_count, late_count = (
            metrics.get[key] for key in ("first", "last", "count", "stragglers")
        )
        if not row_count:
            return replace(progress, micro_batch=micro_batch)
        if late_count and self.needs_whole_batches:
            log.warning(
                "%s: %d requests arrived for batches that were decided already",
                self.folder,
                late_count,
            )
        return replace(
            progress,
            micro_batch=micro_batch,
            held=progress.held | {name: BufferedBatch(first, last, row_count)},
            reached=(
                self._reached_after(name, last, row_count)
                if self.needs_whole_batches
                else {}
            ),
            stragglers=progress.stragglers + late_count,
        )

    def _reached_after(
        self, name: str, last_batch: int, row_count: int
    ) -> dict[str, int]:
        previous = self.progress.reached if self._source.skips_partitions else {}
        if self._source.partition_column is None:
            current = {"0": last_batch}
        else:
            current = dict(
                _coalesce_if_small(self._read_held([name]), row_count)
                .groupBy("source_partition")
                .max("batch_start")
                .collect()
            )
        latest_by_partition = previous | {
            p: max(batch, previous.get(p, batch)) for p, batch in current.items()
        }
        lag_cutoff = max(latest_by_partition.values()) - self.patience.max_lag_s
        return {
            p: batch
            for p, batch in latest_by_partition.items()
            if p in current or batch >= lag_cutoff
        }

    def _run_due_step(self) -> None:
        buffer, end = self.progress.held, self.progress.complete_before
        if ready := {
            name: entry
            for name, entry in buffer.items()
            if max(entry.first, entry.undecided_from) < end
        }:
            self.decide(self._step_over(ready, end))
            buffer = {
                name: entry._replace(undecided_from=end)
                for name, entry in buffer.items()
                if entry.last >= end
            }
            self._save(
                replace(self.progress, held=buffer, steps=self.progress.steps + 1)
            )
        for name in self._own_held - buffer.keys():
            self._held.child(name).remove()
            self._own_held.remove(name)

    def _step_over(self, ready: dict[str, BufferedBatch], end: int) -> BatchRange:
        names_by_start = defaultdict(list)
        for name, entry in ready.items():
            names_by_start[entry.undecided_from].append(name)
        dfs = (
            self._read_held(names).filter(f"batch_start >= {start}")
            for start, names in names_by_start.items()
        )
        requests = (
            reduce(DataFrame.union, dfs)
            .filter(f"batch_start < {end}")
            .drop("source_partition")
        )
        first = min(max(entry.first, entry.undecided_from) for entry in ready.values())
        last = min(max(entry.last for entry in ready.values()), end - self.batch_s)
        requests = _coalesce_if_small(
            requests, sum(entry.rows for entry in ready.values())
        )
        return BatchRange(
            self.progress.steps,
            requests,
            first,
            last,
            few_batches=last - first < MAX_BROADCAST_BATCHES * self.batch_s,
        )

    def _read_held(self, names: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, source_partition STRING")
        return reader.parquet(*(f"{self._held.path}/{name}" for name in names))

    def _load(self) -> JobProgress:
        progress = JobProgress(**self._note.read())
        return replace(
            progress,
            held={name: BufferedBatch(*entry) for name, entry in progress.held.items()},
        )

    def _save(self, progress: JobProgress) -> None:
        self._note.write(asdict(progress))
        self.progress = progress


def _coalesce_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    return df.coalesce(1) if max_row_count <= MAX_SINGLE_TASK_ROWS else df
