"""Evaluate the detection rule against manually labelled IPs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.windows import summarize_windows
from botsieve.rule import Rule


def get_latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each IP's latest bot or human verdict as ``label``, with its ``labelled_at``. Ties resolve to ``bot``."""
    return (
        verdicts.filter("verdict IN ('bot', 'human')")
        .groupBy("ip")
        .agg(
            F.expr(
                "if(max(labelled_at) FILTER (WHERE verdict = 'bot') = max(labelled_at), 'bot', 'human') AS label"
            ),
            F.expr("max(labelled_at) AS labelled_at"),
        )
    )


def evaluate_rule(requests: DataFrame, labels: DataFrame, rule: Rule) -> DataFrame:
    """Return the peak request count and classification outcome for each labelled IP."""
    is_blocked = f"peak >= {rule.least_bot_requests}"
    return labels.join(summarize_windows(requests, rule), "ip", "left").selectExpr(
        "ip",
        "label",
        "coalesce(peak, 0) AS peak",
        f"""CASE label WHEN 'bot' THEN if({is_blocked}, 'caught', 'missed')
                       ELSE if({is_blocked}, 'wrongly_blocked', 'passed') END AS outcome""",
    )


def score_thresholds(
    requests: DataFrame, labels: DataFrame, rule: Rule, max_threshold: int = 100
) -> DataFrame:
    """Compute F1 for thresholds 1 to ``max_threshold`` and mark the best as ``chosen``. Ties go to the highest."""
    peaks = labels.join(summarize_windows(requests, rule), "ip").selectExpr(
        f"least(peak, {max_threshold}) AS threshold", "label"
    )
    thresholds = requests.sparkSession.range(
        1, max_threshold + 1, numPartitions=1
    ).toDF("threshold")
    # The aggregation leaves one row per threshold, so the unpartitioned windows stay small.
    return (
        peaks.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.expr("count_if(label = 'bot') AS bots"),
            F.expr("count_if(label = 'human') AS humans"),
        )
        .selectExpr(
            "threshold",
            "sum(bots) OVER (ORDER BY threshold DESC) AS caught",
            "sum(bots) OVER (ORDER BY threshold) - bots AS missed",
            "sum(humans) OVER (ORDER BY threshold DESC) AS wrongly_blocked",
        )
        .selectExpr(
            "*",
            "if(caught = 0, 0D, 2 * caught / (2 * caught + missed + wrongly_blocked)) AS f1",
        )
        .selectExpr(
            "*", "row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS chosen"
        )
    )
