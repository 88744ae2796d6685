"""Aggregate a stream over event-time windows without keeping a state row per IP and window."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.functions.times import MIN_TIME_SENTINEL
from botsieve.session import observe

# Groups requests by window. The result must include ``window_end`` and the given extra aggregate column.
WindowAggregate = Callable[[DataFrame, Column], DataFrame]


class RecentRequests:
    """Buffers the micro-batches that still contribute to an open window, each written once as a ``batch=N`` partition.

    In a backlog, nearly every window starts and ends within one micro-batch. Spark's state store would still look up,
    write and delete each window individually, which is much slower than re-aggregating the recent requests.

    Windows close according to Spark's watermark semantics: the watermark lags the latest event time by
    ``watermark_s`` and takes effect two micro-batches later. ``window_s`` is the window duration.
    """

    NOTE = "_note.json"

    def __init__(
        self, spark: SparkSession, path: str, window_s: int, watermark_s: int
    ) -> None:
        self.folder = Folder(spark, path)
        self.window_s = window_s
        self.watermark_s = watermark_s
        self._own: set[int] = set()

    def update(
        self, requests: DataFrame, batch_id: int, aggregate: WindowAggregate
    ) -> DataFrame:
        """Add a micro-batch idempotently and return the open windows it updates."""
        if not self._batch(batch_id).exists():
            self._add(requests, batch_id)
        metadata = self._note(batch_id)
        retained_ids = {
            batch_id,
            *(stored_id for stored_id, _ in metadata["last_times"]),
        }
        for stored_id in self._own - retained_ids:
            self._batch(stored_id).remove()
        self._own &= retained_ids

        reader = requests.sparkSession.read.schema(requests.schema).option(
            "basePath", self.folder.path
        )
        min_window_end = max(metadata["first_time"], metadata["watermark"]) + 1
        recent_requests = reader.parquet(
            *(self._batch(stored_id).path for stored_id in sorted(retained_ids))
        )
        candidate_requests = recent_requests.filter(
            f"event_time >= {min_window_end - self.window_s}"
        )
        windows = aggregate(
            candidate_requests, F.expr(f"max(batch) = {batch_id} AS is_changed")
        )
        return windows.filter(
            f"is_changed AND window_end > {metadata['watermark']}"
        ).drop("is_changed")

    def _add(self, requests: DataFrame, batch_id: int) -> None:
        """Commit the rows and their metadata atomically, so a replayed micro-batch produces the same result."""
        prev_metadata = self._note(batch_id - 1)
        watermark = prev_metadata["next_watermark"]
        next_watermark = max(
            [
                watermark,
                *(last - self.watermark_s for _, last in prev_metadata["last_times"]),
            ]
        )
        eviction_cutoff = max(watermark - self.window_s, MIN_TIME_SENTINEL)
        requests, stats = observe(
            requests, first=F.min("event_time"), last=F.max("event_time")
        )
        with self.folder.publishing(f"batch={batch_id}") as staging_dir:
            requests.write.parquet(staging_dir.path)
            first, last = (
                MIN_TIME_SENTINEL if stats.get[key] is None else stats.get[key]
                for key in ("first", "last")
            )
            last_times = [*prev_metadata["last_times"], (batch_id, last)]
            metadata = {
                "first_time": first,
                "watermark": watermark,
                "next_watermark": next_watermark,
                "last_times": [
                    (stored_id, time)
                    for stored_id, time in last_times
                    if time > eviction_cutoff
                ],
            }
            staging_dir.write_file(self.NOTE, json.dumps(metadata).encode())
        self._own.add(batch_id)

    def _note(self, batch_id: int) -> dict:
        if batch_id < 0:
            return {"next_watermark": MIN_TIME_SENTINEL, "last_times": []}
        if not self._batch(batch_id).exists():
            raise RuntimeError(
                f"{self._batch(batch_id).path} is missing; restore it, or use a new job folder"
            )
        return json.loads(self._batch(batch_id).read_file(self.NOTE))

    def _batch(self, batch_id: int) -> Folder:
        return self.folder.child(f"batch={batch_id}")
