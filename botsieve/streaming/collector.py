"""The collector job, which ingests log files into the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.records import strip_framing
from botsieve.sources.feeds import Source
from botsieve.sources.topics import FolderTopic, KafkaTopic
from botsieve.streaming.job import StreamJob, run_concurrently


class Collector(StreamJob):
    """Publishes each line of every new log file with its array framing stripped. No lines are parsed or dropped."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: KafkaTopic | FolderTopic | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic or FolderTopic(spark, f"{folder}/topic")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.topic.publisher(
            stream.withColumn("message", strip_framing("line_text"))
        )


class Deployment:
    """Runs the log collector and a topic consumer as one end-to-end pipeline."""

    def __init__(self, collector: Collector, consumer: StreamJob) -> None:
        self.collector = collector
        self.consumer = consumer

    def run(
        self, logs: Source, every_s: int | None = None, end_of_input: bool = False
    ) -> None:
        """Run both stages and await termination. Each resumes from its own checkpoint.

        The collector catches up first, so the consumer sees the full backlog before it processes any batch.
        """
        self.collector.run(logs)
        collector_jobs = [] if every_s is None else [(self.collector, logs)]
        run_concurrently(
            [*collector_jobs, (self.consumer, self.collector.topic)],
            every_s,
            end_of_input,
        )
