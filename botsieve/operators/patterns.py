"""Detect automated traffic patterns that a fixed threshold per IP and window misses or misclassifies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import COUNT_COLUMNS, sum_columns
from botsieve.functions.times import floor_to
from botsieve.functions.web import extract_subnet
from botsieve.operators.timeline import count_gaps, count_per_second, with_time_buckets
from botsieve.operators.windows import count_windows, find_bot_windows
from botsieve.rule import Rule


def find_rolling_peaks(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return the IPs that violate the rule in a sliding window starting at any second.

    ``escapes`` is true if the IP does not violate the rule in any epoch-aligned window.
    """
    lookback_s = rule.window_s - 1
    window_spec = f"PARTITION BY ip, stretch ORDER BY event_time RANGE BETWEEN {lookback_s} PRECEDING AND CURRENT ROW"
    return (
        with_time_buckets(
            count_per_second(requests), "event_time", lookback_s=lookback_s
        )
        .withColumn("rolling", F.expr(f"sum(requests) OVER ({window_spec})"))
        .groupBy("ip", "stretch", floor_to("event_time", rule.window_s))
        .agg(
            F.expr("sum(requests) AS aligned"),
            F.expr(
                "max(struct(rolling, -event_time AS earliness)) FILTER (WHERE NOT borrowed) AS peak"
            ),
        )
        .groupBy("ip")
        .agg(
            F.expr("max(peak).rolling AS rolling_peak"),
            F.expr("-max(peak).earliness AS peak_at"),
            F.expr("max(aligned) AS aligned_peak"),
            F.expr(f"max(aligned) < {rule.least_bot_requests} AS escapes"),
        )
        .filter(rule.broken_by("rolling_peak"))
    )


def find_click_heavy_windows(
    requests: DataFrame, rule: Rule, min_click_ratio: int = 2
) -> DataFrame:
    """Return the bot windows dominated by clicks. ``clicks_suffice`` is true if clicks alone violate the rule."""
    return (
        find_bot_windows(requests, rule)
        .filter(f"clicks >= {min_click_ratio} * transitions")
        .selectExpr(
            "ip",
            "window_start",
            *COUNT_COLUMNS,
            "try_divide(clicks, transitions) AS click_ratio",
            f"clicks >= {rule.least_bot_requests} AS clicks_suffice",
        )
    )


def find_repeat_inflated_windows(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return the bot windows that would no longer violate the rule after deduplicating requests."""
    return (
        requests.groupBy("ip", "event_time", "event_type", "url")
        .agg(F.expr("count(*) AS requests"))
        .groupBy("ip", floor_to("event_time", rule.window_s).alias("window_start"))
        .agg(*sum_columns("requests"), F.expr("count(*) AS distinct_requests"))
        .filter(rule.broken_by("requests") & ~rule.broken_by("distinct_requests"))
    )


def find_subnet_floods(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return the windows in which IPs in the same IPv4 /24 violate the rule collectively but not individually."""
    return (
        count_windows(requests, rule)
        .filter(~rule.broken_by())
        .groupBy(extract_subnet("ip").alias("subnet"), "window_start")
        .agg(*sum_columns("requests"), F.expr("count(*) AS ips"))
        .filter(f"subnet IS NOT NULL AND requests >= {rule.least_bot_requests}")
    )


def find_url_floods(
    requests: DataFrame, rule: Rule, lookback_s: int = 600
) -> DataFrame:
    """Return the windows in which a URL's request count reaches the threshold and exceeds its lookback total."""
    windows = (
        requests.filter("url IS NOT NULL")
        .groupBy("url", floor_to("event_time", rule.window_s).alias("window_start"))
        .agg(F.expr("count(*) AS requests"), F.expr("count(DISTINCT ip) AS ips"))
    )
    window_spec = f"PARTITION BY url, stretch ORDER BY window_start RANGE BETWEEN {lookback_s} PRECEDING AND 1 PRECEDING"
    return (
        with_time_buckets(windows, "window_start", lookback_s)
        .withColumn(
            "earlier_requests",
            F.expr(f"coalesce(sum(requests) OVER ({window_spec}), 0)"),
        )
        .filter(
            f"NOT borrowed AND requests >= {rule.least_bot_requests} AND requests > earlier_requests"
        )
        .drop("stretch", "borrowed")
    )


def measure_cadence(requests: DataFrame) -> DataFrame:
    """Return each IP's number of ``gaps`` between active seconds, its most frequent gap and that gap's share."""
    return (
        count_gaps(requests)
        .filter("gap > 0")
        .groupBy("ip")
        .agg(
            F.expr("sum(times) AS gaps"),
            F.expr("min_by(gap, struct(-times, gap)) AS usual_gap"),
            F.expr("max(times) / sum(times) AS usual_share"),
        )
    )


def find_steady_cadence(
    requests: DataFrame,
    min_gap_count: int = 20,
    min_gap_s: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Return the IPs that send requests mostly at a fixed interval, which suggests automation."""
    return measure_cadence(requests).filter(
        f"gaps >= {min_gap_count} AND usual_gap >= {min_gap_s} AND usual_share >= {min_share}"
    )
