"""Exact traffic reports for dashboards and investigations."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import traffic
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.sources.tables import read_requests


def bot_share_timeline(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count the requests and clicks from blocked IPs per minute."""
    return traffic.bot_share_by_minute(read_requests(spark, data_dir), rule)


def url_clean_clicks(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Count non-bot clicks and visitors per page, alongside bot requests and clicks."""
    return traffic.clicks_by_page(read_requests(spark, data_dir), rule)


def top_bots_per_hour(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Rank the top ten blocked IPs per hour by request count, each with its most requested URL."""
    return traffic.rank_bots_by_hour(read_requests(spark, data_dir), rule)


def traffic_rollup(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate total and bot traffic by host and hour, with subtotals for each dimension and a grand total."""
    return traffic.roll_up_by_host_and_hour(read_requests(spark, data_dir), rule)


def ip_profiles(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Summarize each IP's behaviour in one row to support blocking decisions and appeals."""
    return traffic.profile_ips(read_requests(spark, data_dir), rule)
