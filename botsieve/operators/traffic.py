"""Reports on overall traffic and bot traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import IS_CLICK, sum_columns
from botsieve.functions.times import HOUR_S, MINUTE_S, floor_to, utc_hour
from botsieve.functions.web import extract_host, extract_page
from botsieve.operators.marking import build_block_intervals, mark_seconds
from botsieve.operators.timeline import count_gaps
from botsieve.operators.windows import summarize_windows
from botsieve.rule import Rule


def bot_share_by_minute(requests: DataFrame, rule: Rule) -> DataFrame:
    """Compute per-minute total and bot requests and clicks, active blocked IPs and the bot share of requests."""
    return (
        mark_seconds(requests, rule)
        # A minute never spans time buckets, so adding ``stretch`` avoids a shuffle without changing the groups.
        .groupBy(
            "ip", "stretch", floor_to("event_time", MINUTE_S).alias("minute_start")
        )
        .agg(
            *sum_columns("requests", "clicks"),
            F.expr("sum(if(is_bot, requests, 0)) AS bot_requests"),
            F.expr("sum(if(is_bot, clicks, 0)) AS bot_clicks"),
        )
        .groupBy("minute_start")
        .agg(
            *sum_columns("requests", "bot_requests", "clicks", "bot_clicks"),
            F.expr("count_if(bot_requests > 0) AS bot_ips"),
        )
        .withColumn("bot_share", F.expr("bot_requests / requests"))
    )


def clicks_by_page(requests: DataFrame, rule: Rule) -> DataFrame:
    """Count total requests, bot traffic, and non-bot clicks and visitors per page."""
    visits = requests.filter("url IS NOT NULL").select(
        "ip",
        "event_time",
        extract_page("url").alias("page"),
        F.expr(f"{IS_CLICK} AS is_click"),
    )
    return (
        build_block_intervals(requests, rule)
        .flag(visits, at="event_time")
        .groupBy("page")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(is_bot) AS bot_requests"),
            F.expr("count_if(is_bot AND is_click) AS bot_clicks"),
            F.expr("count_if(NOT is_bot AND is_click) AS clean_clicks"),
            F.expr("count(DISTINCT if(is_bot, NULL, ip)) AS clean_visitors"),
        )
    )


def rank_bots_by_hour(requests: DataFrame, rule: Rule, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` IPs by marked requests in each hour, with each IP's most requested URL.

    Spark applies the limit on ``place`` in every task before the final shuffle, avoiding a full sort of each hour.
    """
    return (
        build_block_intervals(requests, rule)
        .keep_listed(requests.select("ip", "event_time", "url"), at="event_time")
        .groupBy(floor_to("event_time", HOUR_S).alias("hour_start"), "ip", "url")
        .agg(F.expr("count(*) AS hits"))
        .groupBy("hour_start", "ip")
        .agg(
            F.expr("sum(hits) AS bot_requests"),
            F.expr("min(if(url IS NULL, NULL, struct(-hits, url))).url AS top_url"),
        )
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY hour_start ORDER BY bot_requests DESC, ip)"
            ),
        )
        .filter(f"place <= {top_n}")
        .selectExpr(
            "hour_start", "bigint(place) AS place", "ip", "bot_requests", "top_url"
        )
    )


def roll_up_by_host_and_hour(requests: DataFrame, rule: Rule) -> DataFrame:
    """Count requests and distinct IPs per host and hour, with subtotals marked by ``*``."""
    grouping_sets = [
        ["ip", "host", "hour_start"],
        ["ip", "host"],
        ["ip", "hour_start"],
        ["ip"],
    ]
    ip_counts = (
        build_block_intervals(requests, rule)
        .flag(
            requests.select("ip", "event_time", extract_host("url").alias("host")),
            at="event_time",
        )
        .groupBy("host", floor_to("event_time", HOUR_S).alias("hour_start"), "ip")
        .agg(F.expr("count(*) AS requests"), F.expr("count_if(is_bot) AS bot_requests"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*sum_columns("requests", "bot_requests"))
    )
    totals = ip_counts.groupBy("host", "hour_start").agg(
        *sum_columns("requests", "bot_requests"),
        F.expr("count(*) AS ips"),
        F.expr("count_if(bot_requests > 0) AS bot_ips"),
    )
    period = F.when(F.isnull("hour_start"), "*").otherwise(utc_hour("hour_start"))
    return totals.select(
        F.expr("coalesce(host, '*') AS host"),
        period.alias("period"),
        "requests",
        "ips",
        "bot_requests",
        "bot_ips",
    )


def summarize_urls(requests: DataFrame) -> DataFrame:
    """Return each IP's first and last event times and its distinct URL count."""
    return requests.groupBy("ip").agg(
        F.expr("min(event_time) AS first_seen"),
        F.expr("max(event_time) AS last_seen"),
        F.expr("count(DISTINCT url) AS urls"),
    )


def compute_median_gaps(requests: DataFrame) -> DataFrame:
    """Compute the exact median time between each IP's consecutive requests from its gap histogram."""
    return (
        count_gaps(requests)
        .selectExpr(
            "ip",
            "gap",
            "sum(times) OVER (PARTITION BY ip ORDER BY gap) AS up_to",
            "sum(times) OVER (PARTITION BY ip) AS gaps",
        )
        .filter("2 * up_to >= gaps")
        .groupBy("ip")
        .agg(
            F.expr(
                "(min(gap) + min(gap) FILTER (WHERE 2 * up_to > gaps)) / 2 AS median_gap"
            )
        )
    )


def profile_ips(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return one row per IP summarizing its request volume, request rate and URL diversity."""
    return (
        summarize_urls(requests)
        .join(summarize_windows(requests, rule), "ip")
        .join(compute_median_gaps(requests), "ip", "left")
        .select(
            "ip",
            "first_seen",
            "last_seen",
            "requests",
            "clicks",
            "urls",
            "active_windows",
            "bot_windows",
            "peak",
            "median_gap",
        )
    )
