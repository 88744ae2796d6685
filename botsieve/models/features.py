"""Behavioural features per IP address. None is derived from the IP string itself or from a label."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.counts import request_counts
from botsieve.functions.times import MINUTE_S
from botsieve.operators.patterns import measure_cadence
from botsieve.operators.traffic import summarize_urls
from botsieve.operators.windows import summarize_windows
from botsieve.rule import Rule

# Added to the denominator of each proportion so that one or two requests do not produce an extreme value.
SMOOTHING = 5

# Features of request patterns rather than volume, as SQL expressions over the output of compute_ip_stats.
BEHAVIOUR_FEATURES = {
    "burst": "ln(peak)",
    "density": "ln(requests / active_windows)",
    "clicking": f"clicks / (requests + {SMOOTHING})",
    "revisiting": f"(requests - urls) / (requests + {SMOOTHING})",
    "regularity": f"coalesce((usual_share * gaps - 1) / (gaps + {SMOOTHING}), 0)",
}

IP_FEATURES = {
    **BEHAVIOUR_FEATURES,
    "volume": "ln(requests)",
    "breadth": "ln(1 + urls)",
    "pace": "ln(1 + coalesce(usual_gap, 0))",
}

# compute_minute_stats only needs this hash, not the full URL.
URL_HASH = "xxhash64(url)"

# SQL expressions over the output of compute_minute_stats.
MINUTE_FEATURES = {
    "volume": "requests",
    "clicks": "clicks",
    "clicking": "clicks / requests",
    "density": "requests / seconds",
    "variety": "urls / requests",
    "duration": "duration",
    "pace": "duration / greatest(seconds - 1, 1)",
}


def compute_ip_stats(requests: DataFrame, rule: Rule) -> DataFrame:
    """Return one row per IP with the aggregates used to compute its features."""
    counts = summarize_windows(requests, rule).join(summarize_urls(requests), "ip")
    return counts.join(measure_cadence(requests), "ip", "left")


def compute_minute_stats(
    requests: DataFrame, *extra_aggs: Column, url_hash: str = URL_HASH
) -> DataFrame:
    """Aggregate batch or streaming requests by IP and one-minute window of ``happened_at``.

    Streaming does not support distinct aggregations. Instead, active seconds are counted exactly with a bitmask, and
    URLs are counted with a fixed-size sketch that has an error of a few percent at any cardinality. ``extra_aggs``
    are additional aggregates. If the requests only store a precomputed ``URL_HASH``, ``url_hash`` names that column.
    """
    return (
        requests.groupBy("ip", F.window("happened_at", f"{MINUTE_S} seconds"))
        .agg(
            *request_counts(),
            F.expr(
                f"bit_count(bit_or(shiftleft(1L, int(pmod(event_time, {MINUTE_S}))))) AS seconds"
            ),
            F.expr(f"least(approx_count_distinct({url_hash}), count(*)) AS urls"),
            F.expr("max(event_time) - min(event_time) AS duration"),
            *extra_aggs,
        )
        .withColumn("minute_start", F.expr("unix_seconds(window.start)"))
    )


def as_vector(features: Mapping[str, str]) -> Column:
    """Assemble the given features into a Spark ML vector column."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({sql})' for sql in features.values())})")
    )
