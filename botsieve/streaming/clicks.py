"""Detect clicks with no preceding view of the same page from the same IP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.counts import IS_CLICK
from botsieve.functions.times import ARRIVAL_SECOND
from botsieve.operators.expiry import TtlIntervals
from botsieve.operators.joins import LookupTable
from botsieve.operators.requests import CLOCK_SKEW_TOLERANCE_S, filter_on_time_requests
from botsieve.session import materialize
from botsieve.sources.stores import AppendTable, ExpiringLog, SnapshotTable
from botsieve.streaming.job import StreamJob

CLICKS_SCHEMA = "request_id BIGINT, ip STRING, event_time BIGINT, url STRING"
VIEWS_SCHEMA = "ip STRING, url STRING, event_time BIGINT"


class UnviewedClickFinder(StreamJob):
    """Reads typed requests in arrival order and writes clicks with no view in the preceding ``lookback_s`` seconds.

    A stream-stream join would match every click to every recent view, causing row explosion when an IP repeatedly
    requests one page. Instead, views are merged into the intervals they cover, so each click joins to a single row.

    A view can arrive after its click, so a click stays pending until all on-time requests up to its event time have
    arrived. Views are written once, and only views of clicked pages are shuffled.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, folder: str, lookback_s: int = 600) -> None:
        super().__init__(spark, folder)
        self.lookback_s = lookback_s
        self.decided = AppendTable(spark, f"{folder}/clicks", CLICKS_SCHEMA)
        self.waiting = SnapshotTable(spark, f"{folder}/waiting_clicks", CLICKS_SCHEMA)
        self.views = ExpiringLog(spark, f"{folder}/recent_views", VIEWS_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = filter_on_time_requests(stream).filter(
            "url IS NOT NULL AND event_type IN ('click', 'view')"
        )
        return requests.writeStream.foreachBatch(self._judge)

    def clicks(self) -> DataFrame:
        """Return the finalized unviewed clicks, plus pending clicks with no matching view so far."""
        return self.decided.read().unionByName(self.waiting.read())

    def _judge(self, requests: DataFrame, micro_batch: int) -> None:
        min_arrival, max_arrival = requests.selectExpr(
            f"min({ARRIVAL_SECOND})", f"max({ARRIVAL_SECOND})"
        ).first()
        if min_arrival is None:
            return
        min_click_time = min_arrival - CLOCK_SKEW_TOLERANCE_S
        complete_before = max_arrival - CLOCK_SKEW_TOLERANCE_S
        clicks = (
            requests.filter(IS_CLICK)
            .select(*self.waiting.columns)
            .union(self.waiting.read(before=micro_batch))
        )
        views = requests.filter(f"NOT {IS_CLICK}").select(*self.views.columns)

        clicked_pages = LookupTable(clicks.select("ip", "url").distinct(), "ip", "url")
        matched_views = clicked_pages.join_to(
            views.union(self.views.read(live_at=min_click_time)), "left_semi"
        )
        view_intervals = TtlIntervals(
            matched_views, "event_time", self.lookback_s + 1, keys=("ip", "url")
        )
        unviewed = materialize(
            view_intervals.flag(clicks, at="event_time", name="was_viewed").filter(
                "NOT was_viewed"
            )
        )
        self.decided.append(
            unviewed.filter(f"event_time < {complete_before}"), micro_batch
        )
        self.waiting.write(
            unviewed.filter(f"event_time >= {complete_before}"), micro_batch
        )

        # Among views that precede all future clicks, only the latest per IP and URL is needed.
        retained = (
            views.filter(f"event_time >= {complete_before - self.lookback_s}")
            .groupBy("ip", "url", F.expr(f"greatest(event_time, {complete_before})"))
            .agg(F.expr("max(event_time) AS event_time"))
        )
        self.views.append(
            retained,
            micro_batch,
            expired_by=max_arrival + CLOCK_SKEW_TOLERANCE_S + self.lookback_s + 1,
        )
        self.views.forget(expired_by=min_click_time)
