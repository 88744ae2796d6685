"""Tables of requests with bot flags, built in batch from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import HOUR_S, floor_to
from botsieve.operators.joins import LookupTable
from botsieve.operators.marking import mark_by_event_time
from botsieve.operators.parsing import REQUEST_FIELDS, parse_lines
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.schemas import MARKED_REQUESTS_SCHEMA
from botsieve.session import materialize, stage_as_parquet
from botsieve.sources.logs import LogFolder
from botsieve.sources.stores import HourlyTable, SnapshotTable, get_distinct_hours

# A row with ``corrects`` set supersedes the row with the same ``request_id`` in an earlier load.
CORRECTED_MARKS_SCHEMA = "request_id BIGINT, ip STRING, event_time BIGINT, is_bot BOOLEAN, change STRING, corrects BOOLEAN"


def backfill(logs: LogFolder, output_path: str, rule: Rule = DEFAULT_RULE) -> DataFrame:
    """Rebuild the marked table from log files using event time, and return it. A rerun overwrites the table."""
    # Marking scans the requests twice. Stage them so that parsing and ID generation run only once.
    requests = stage_as_parquet(
        parse_lines(logs.read()).selectExpr("uuid() AS id", *REQUEST_FIELDS)
    )
    table = SnapshotTable(logs.spark, output_path, MARKED_REQUESTS_SCHEMA)
    table.write(mark_by_event_time(requests, rule))
    return table.read()


class CorrectableMarks:
    """Event-time bot flags, keyed by ``request_id`` and corrected when late requests arrive.

    ``change`` records each row's status relative to the initial load: ``inserted``, ``updated`` or ``unchanged``.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: Rule = DEFAULT_RULE
    ) -> None:
        self.rule = rule
        self.table = HourlyTable(
            spark, path, CORRECTED_MARKS_SCHEMA, "event_time", _apply_corrections
        )

    def create(self, requests: DataFrame) -> None:
        """Write the initial load, computing flags from these requests only. No-op if that load already exists."""
        marked_df = mark_by_event_time(
            requests.select("request_id", "ip", "event_time"), self.rule
        )
        self.table.append(
            marked_df.selectExpr("*", "'unchanged' AS change", "false AS corrects"),
            load=0,
        )

    def merge(self, requests: DataFrame) -> None:
        """Insert new requests and update the flags they change. Unchanged rows are not rewritten.

        Flags are recomputed only for the incoming IPs and the hours they can affect. At the boundary of that range, an
        existing flag may depend on requests that are not read. This is safe, as adding requests never clears a flag.
        """
        margin_s = self.rule.ttl_s + self.rule.window_s
        incoming_df = materialize(requests.select("request_id", "ip", "event_time"))
        hours = F.sequence(
            *(floor_to(f"event_time {sign} {margin_s}", HOUR_S) for sign in "-+"),
            F.lit(HOUR_S),
        )
        affected_keys = LookupTable(
            incoming_df.select("ip", F.explode(hours).alias("hour")).distinct(),
            "ip",
            "hour",
        )
        existing_df = stage_as_parquet(
            affected_keys.join_to(
                self.table.read(get_distinct_hours(affected_keys.rows, "hour")),
                "left_semi",
            )
        )
        new_df = incoming_df.join(existing_df, "request_id", "left_anti").withColumn(
            "change", F.lit("inserted")
        )
        combined_df = existing_df.withColumnRenamed("is_bot", "was_bot").unionByName(
            new_df, allowMissingColumns=True
        )
        changed_df = mark_by_event_time(combined_df, self.rule).filter(
            "was_bot IS NULL OR is_bot AND NOT was_bot"
        )
        upserts_df = changed_df.withColumns(
            {
                "change": F.expr("if(change = 'unchanged', 'updated', change)"),
                "corrects": F.isnotnull("was_bot"),
            }
        )
        self.table.append(
            upserts_df, (self.table.last_load() or 0) + 1, keep_empty=False
        )

    def read(self) -> DataFrame:
        """Return one row per request, with corrections applied."""
        return self.table.read().drop("corrects", "hour")


def _apply_corrections(marks: DataFrame) -> DataFrame:
    """Drop superseded rows. A flag changes at most once, so each request has at most one correction."""
    corrected_ids = LookupTable(
        marks.filter("corrects").selectExpr("request_id", "true AS is_corrected"),
        "request_id",
    )
    return (
        corrected_ids.join_to(marks)
        .filter("corrects OR is_corrected IS NULL")
        .drop("is_corrected")
    )
