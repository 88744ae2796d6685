"""Add a bot flag to every stored request, using one of several definitions of a blocked IP."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.batch.marked import CorrectableMarks, backfill
from botsieve.functions.times import ARRIVAL_SECOND
from botsieve.operators.blocklist import get_active_entries
from botsieve.operators.bot_set import BotSet
from botsieve.operators.marking import find_episodes, mark_by_event_time, mark_listed
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.session import create_scratch_dir
from botsieve.sources.logs import LogArchive
from botsieve.sources.stores import SnapshotTable
from botsieve.sources.tables import read_blocklist_entries, read_requests, read_table

MARKED_REPORT = "request_id BIGINT, ip STRING, event_time BIGINT, event_type STRING, url STRING, is_bot BOOLEAN"


def mark_by_snapshot(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Store all requests, flagging those whose IP is currently on the blocklist."""
    active_entries = get_active_entries(read_blocklist_entries(spark, data_dir, rule))
    report = SnapshotTable(
        spark, work_dir or create_scratch_dir(spark, "marked"), MARKED_REPORT
    )
    report.write(mark_listed(read_requests(spark, data_dir), active_entries))
    return report.read()


def mark_by_bot_set(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Flag the requests whose IP was in the bot set at arrival time."""
    bot_set = BotSet(read_table(spark, data_dir, "bot_set_writes"), rule)
    return bot_set.flag(read_requests(spark, data_dir), at=ARRIVAL_SECOND).drop(
        "arrived_at"
    )


def mark_as_of(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Flag the requests whose IP was blocked by the rule at event time."""
    return mark_by_event_time(read_requests(spark, data_dir).drop("arrived_at"), rule)


def block_episodes(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List and number each IP's continuous block intervals to identify repeat offenders."""
    return find_episodes(read_requests(spark, data_dir), rule)


def remark_after_late_rows(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Mark the on-time requests, then merge in the late-arriving ones and correct the flags."""
    requests = read_requests(spark, data_dir)
    is_delayed = f"{ARRIVAL_SECOND} - {rule.watermark_s} > event_time"
    marks = CorrectableMarks(
        spark, work_dir or create_scratch_dir(spark, "marks"), rule
    )
    marks.create(requests.filter(f"NOT ({is_delayed})"))
    marks.merge(requests.filter(is_delayed))
    return marks.read()


def backfill_logs_to_marked_store(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Restore the stored log lines to a text file archive, and backfill the marked table from it."""
    archive = LogArchive(spark, create_scratch_dir(spark, "logs"))
    archive.deliver(read_table(spark, data_dir, "log_lines"))
    return backfill(archive, work_dir or create_scratch_dir(spark, "marked"), rule)
