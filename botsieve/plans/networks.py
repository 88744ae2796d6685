"""Graph analysis of IPs linked by the pages they request."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.graph import propagate_suspicion
from botsieve.operators.lockstep import Lockstep, find_botnets
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.sources.tables import read_requests


def lockstep_ip_pairs(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Find IP pairs that repeatedly request the same low-traffic pages in the same windows."""
    return Lockstep(read_requests(spark, data_dir), rule).pairs_with_urls()


def botnet_components(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Group lockstep IPs into botnets (connected components), and count the members the rule alone detects."""
    return find_botnets(read_requests(spark, data_dir), rule)


def suspicion_spread(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Score every IP by propagating suspicion from detected bots over the IP-URL graph."""
    return propagate_suspicion(read_requests(spark, data_dir), rule)
