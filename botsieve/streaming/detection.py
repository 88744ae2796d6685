"""The main detection jobs. They process arrival batches, so a replay gives the same result as the live run."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.parsing import extract_requests
from botsieve.operators.requests import filter_valid_requests
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import MARKED_REQUESTS_SCHEMA
from botsieve.sources.sinks import MarkedSink
from botsieve.sources.stores import AppendTable
from botsieve.streaming.arrivals import ArrivalBatchJob, Patience, BatchRange
from botsieve.streaming.detectors import Detector, OpenWindows

ALERTS_SCHEMA = (
    "batch_start BIGINT, ip STRING, window_start BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT, "
    "is_first BOOLEAN"
)


class Detect(ArrivalBatchJob):
    """Runs a detector on topic messages or typed requests. The job shares the detector's folder."""

    def __init__(
        self,
        detector: Detector,
        parser: str = "positional",
        patience: Patience = Patience(),
    ) -> None:
        super().__init__(
            detector.spark, detector.folder, detector.rule.batch_s, patience
        )
        self.detector = detector
        self.rule = detector.rule
        self.parser = parser

    def requests(self, stream: DataFrame) -> DataFrame:
        return extract_requests(stream, self.parser)

    def decide(self, step: BatchRange) -> None:
        self.detector.detect(step)

    def has_earlier_output(self) -> bool:
        return super().has_earlier_output() or self.detector.has_published()

    def announce(self, complete_before: int | None) -> None:
        self.detector.announce(complete_before)


class DetectAndMark(Detect):
    """Runs detection and writes all requests, including late ones, flagged if the IP is blocked after their batch."""

    schema = f"{Detect.schema}, url STRING, id STRING"

    def __init__(
        self,
        detector: Detector,
        parser: str = "positional",
        patience: Patience = Patience(),
        sink: MarkedSink | None = None,
    ) -> None:
        super().__init__(detector, parser, patience)
        self.marked = sink or AppendTable(
            self.spark, f"{self.folder}/marked", MARKED_REQUESTS_SCHEMA
        )

    def decide(self, step: BatchRange) -> None:
        self.detector.detect(step)
        self.marked.append(
            self.detector.blocked(step).flag(step.requests, at="batch_start"),
            step.number,
        )


class AlertLogger(ArrivalBatchJob):
    """Reads typed requests and logs an alert whenever a batch updates a window that has reached the threshold."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: Rule = DEFAULT_RULE,
        patience: Patience = Patience(),
    ) -> None:
        super().__init__(spark, folder, rule.batch_s, patience)
        self.rule = rule
        self.windows = OpenWindows(spark, f"{folder}/open_windows", rule)
        self.log = AppendTable(spark, f"{folder}/alerts", ALERTS_SCHEMA)

    def requests(self, stream: DataFrame) -> DataFrame:
        return filter_valid_requests(stream)

    def decide(self, step: BatchRange) -> None:
        self.log.append(self.windows.add(step), step.number)
