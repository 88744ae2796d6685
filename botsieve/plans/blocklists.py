"""Read, merge and report on the shared blocklist and the bot set using their write history."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.batch.blocklists import BotSetMigration, MergedBlocklist
from botsieve.operators.blocklist import get_active_entries, compute_size_timeline
from botsieve.operators.bot_set import get_current_members
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.session import create_scratch_dir
from botsieve.sources.feeds import split_by_time
from botsieve.sources.tables import read_blocklist_entries, read_table


def blocklist_merge(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
    loads: int = 3,
) -> DataFrame:
    """Incrementally upsert the write history into a table holding the latest entry for each IP."""
    blocklist = MergedBlocklist(
        spark, work_dir or create_scratch_dir(spark, "blocklist")
    )
    for entries in split_by_time(
        read_blocklist_entries(spark, data_dir, rule), "flagged_at", loads
    ):
        blocklist.upsert(entries)
    return blocklist.read()


def blocklist_active(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List the IPs that are blocked as of the last write, with their remaining TTL."""
    return get_active_entries(read_blocklist_entries(spark, data_dir, rule))


def bot_set_active(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """List the bot set's members as of the last write, flagging those retained only by other members' writes."""
    return get_current_members(read_table(spark, data_dir, "bot_set_writes"), rule)


def migrate_bot_set(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
) -> DataFrame:
    """Migrate the bot set's text summaries to the typed blocklist, and quarantine those that fail to parse."""
    migration = BotSetMigration(
        spark, work_dir or create_scratch_dir(spark, "migration"), rule
    )
    migration.run(
        read_blocklist_entries(spark, data_dir, rule),
        read_table(spark, data_dir, "bot_set_writes"),
    )
    return migration.blocklist.read()


def blocklist_size_timeline(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count the blocked and newly blocked IPs at each minute boundary."""
    return compute_size_timeline(read_blocklist_entries(spark, data_dir, rule))
