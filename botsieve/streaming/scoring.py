"""Score live traffic with a model trained on historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.times import MINUTE_S
from botsieve.models.classifier import BotClassifier
from botsieve.models.features import MINUTE_FEATURES, URL_HASH, compute_minute_stats
from botsieve.operators.requests import filter_on_time_requests
from botsieve.streaming.aggregates import (
    ON_TIME_WATERMARK_S,
    OnTimeWindowJob,
    with_watermark,
)

MINUTE_SCORES_SCHEMA = "ip STRING, minute_start BIGINT, requests BIGINT, score DOUBLE"


def train_minute_model(history: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit and save the model for ``MinuteScorer``. Each one-minute window inherits the label of its IP."""
    minute_stats = compute_minute_stats(
        with_watermark(filter_on_time_requests(history), ON_TIME_WATERMARK_S)
    )
    BotClassifier(model_path, MINUTE_FEATURES).train(minute_stats.join(labels, "ip"))


class MinuteScorer(OnTimeWindowJob):
    """Reads typed requests and rescores each IP's current one-minute window whenever it receives new requests."""

    kept_columns = ("event_type", f"{URL_HASH} AS url_hash")

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder, MINUTE_SCORES_SCHEMA, MINUTE_S)
        self.classifier = BotClassifier(model_path, MINUTE_FEATURES)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._score = self.classifier.load(self.spark)
        return super().writer(stream)

    def aggregate(self, requests: DataFrame, extra_agg: Column) -> DataFrame:
        stats = compute_minute_stats(
            with_watermark(requests, ON_TIME_WATERMARK_S),
            extra_agg,
            url_hash="url_hash",
        )
        return self._score(
            stats.selectExpr("*", f"minute_start + {MINUTE_S} AS window_end")
        )
