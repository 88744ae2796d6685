"""Unsupervised clustering and anomaly scoring of IP addresses."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from botsieve.models.features import BEHAVIOUR_FEATURES, as_vector
from botsieve.operators.traffic import summarize_urls
from botsieve.operators.windows import summarize_windows
from botsieve.rule import Rule
from botsieve.session import materialize

CLUSTER_FEATURES = {
    "volume": "ln(requests)",
    "burst": "ln(peak)",
    "breadth": "ln(1 + urls)",
    "clicking": "click_share",
}

# Lower bound on the interquartile range, so that a near-constant feature cannot dominate the anomaly score.
MIN_SPREAD = 0.05


def cluster_ips(
    requests: DataFrame, rule: Rule, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster IPs with k-means on their standardized request volume, peak, URL count and click share."""
    columns = ("ip", "requests", "peak", "urls")
    counts = summarize_windows(requests, rule).join(summarize_urls(requests), "ip")
    ip_stats = materialize(
        counts.selectExpr(*columns, "clicks / requests AS click_share")
    )
    if ip_stats.drop("ip").distinct().count() < 2:
        return ip_stats.selectExpr("*", "0L AS cluster")
    unscaled = ip_stats.withColumn("raw", as_vector(CLUSTER_FEATURES))
    scaled = (
        StandardScaler(withMean=True, inputCol="raw", outputCol="features")
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_clusters, maxIter=50, tol=0.02, seed=seed).fit(scaled)
    return model.transform(scaled).selectExpr(
        *columns, "click_share", "bigint(prediction) AS cluster"
    )


def score_anomalies(
    ip_stats: DataFrame, features: Mapping[str, str] = BEHAVIOUR_FEATURES
) -> DataFrame:
    """Add ``score``: the Euclidean distance of an IP's features from their medians, in interquartile ranges.

    Medians and quartiles are used as the baseline because bots are common enough to skew the mean.
    """
    ip_stats = materialize(ip_stats)
    quartiles = ip_stats.selectExpr(
        *(
            f"coalesce(percentile_approx({sql}, array(0.25, 0.5, 0.75)), array(0, 0, 0))"
            for sql in features.values()
        )
    ).first()
    squared_deviations = [
        f"pow((({sql}) - {median}D) / {max(q3 - q1, MIN_SPREAD)}D, 2)"
        for sql, (q1, median, q3) in zip(features.values(), quartiles, strict=True)
    ]
    return ip_stats.selectExpr("*", f"sqrt({' + '.join(squared_deviations)}) AS score")
