"""Detection and marking as two independent processing-time queries that share only the blocklist.

Use this when the blocklist is shared with other systems. Marking does not wait for detection, so the first requests
of a burst may be written unmarked, and results can vary between runs. The jobs in ``detection`` trade that
independence for deterministic results.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.operators.blocklist import entries_from_windows
from botsieve.operators.marking import mark_listed
from botsieve.operators.parsing import parse_messages
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import MARKED_REQUESTS_SCHEMA
from botsieve.sources.blocklists import Blocklist, StoredBlocklist
from botsieve.sources.feeds import Source
from botsieve.sources.sinks import MarkedSink
from botsieve.sources.stores import AppendTable
from botsieve.streaming.aggregates import running_window_counts
from botsieve.streaming.job import StreamJob, run_concurrently, side_by_side
from botsieve.streaming.recent import RecentRequests

Clock = Callable[[], float]


class LiveDetector(StreamJob):
    """Blocklists an IP as soon as a running count breaches the threshold, and refreshes its TTL as the count grows."""

    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule,
        parser: str,
        blocklist: Blocklist,
        clock: Clock,
    ) -> None:
        super().__init__(spark, folder)
        self.rule = rule
        self.parser = parser
        self.blocklist = blocklist
        self.clock = clock
        self.recent = RecentRequests(
            spark, f"{folder}/recent", rule.window_s, rule.watermark_s
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = parse_messages(stream, self.parser).select(
            "ip", "event_time", "event_type"
        )
        return requests.writeStream.foreachBatch(self._list)

    def _list(self, requests: DataFrame, batch_id: int) -> None:
        now = int(self.clock())
        windows = self.recent.update(requests, batch_id, self._bot_windows)
        self.blocklist.upsert(
            entries_from_windows(windows, f"{now}L", self.rule), now, batch_id
        )

    def _bot_windows(self, requests: DataFrame, extra_agg: Column) -> DataFrame:
        return running_window_counts(requests, self.rule, extra_agg).filter(
            self.rule.broken_by()
        )


class LiveMarker(StreamJob):
    """Writes every request, including late ones, with a flag for whether its IP is currently blocklisted.

    The optional ``keep_pace`` callback runs before each micro-batch to keep marking from getting ahead of detection
    on a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parser: str,
        blocklist: Blocklist,
        sink: MarkedSink,
        clock: Clock,
    ) -> None:
        super().__init__(spark, folder)
        self.parser = parser
        self.blocklist = blocklist
        self.sink = sink
        self.clock = clock
        self.keep_pace: Callable[[], object] | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_messages(stream, self.parser).writeStream.foreachBatch(self._mark)

    def _mark(self, requests: DataFrame, batch_id: int) -> None:
        if self.keep_pace:
            self.keep_pace()
        self.sink.append(
            mark_listed(requests, self.blocklist.listed(int(self.clock()))), batch_id
        )


class LiveService:
    """Runs detection and marking on one topic. The blocklist and the sink default to Parquet directories."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = DEFAULT_RULE,
        parser: str = "positional",
        blocklist: Blocklist | None = None,
        sink: MarkedSink | None = None,
        clock: Clock = time.time,
    ) -> None:
        self.blocklist = blocklist or StoredBlocklist(
            spark, f"{folder}/blocklist", rule
        )
        self.marked = sink or AppendTable(
            spark, f"{folder}/marked", MARKED_REQUESTS_SCHEMA
        )
        self.detector = LiveDetector(
            spark, f"{folder}/detector", rule, parser, self.blocklist, clock
        )
        self.marker = LiveMarker(
            spark, f"{folder}/marker", parser, self.blocklist, self.marked, clock
        )

    def run(self, topic: Source, every_s: int | None = None) -> None:
        """Run both queries concurrently and block: live if ``every_s`` is set, otherwise until they catch up."""
        if every_s is not None:
            run_concurrently([(self.detector, topic), (self.marker, topic)], every_s)
            return
        with self.working_off(topic, every_s=None) as await_caught_up:
            await_caught_up()

    @contextmanager
    def working_off(
        self, topic: Source, every_s: int | None = 0
    ) -> Iterator[Callable[[], None]]:
        """Run both queries on a backlog and yield a function that blocks until they have caught up.

        Marking is cheaper than detection. Unthrottled, it would write hours of requests before their bots were
        detected, so each marking micro-batch first waits for detection to process all available input.
        """
        with side_by_side([(self.detector, topic)], every_s) as (detector_query,):
            self.marker.keep_pace = detector_query.processAllAvailable
            try:
                with side_by_side([(self.marker, topic)], every_s) as (marker_query,):

                    def await_caught_up() -> None:
                        detector_query.processAllAvailable()
                        marker_query.processAllAvailable()

                    yield await_caught_up
            finally:
                self.marker.keep_pace = None
