"""Score and cluster IPs using behavioural models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from botsieve.models.classifier import BotClassifier, split_labels
from botsieve.models.features import IP_FEATURES, compute_ip_stats
from botsieve.models.unlabelled import cluster_ips, score_anomalies
from botsieve.rule import DEFAULT_RULE, Rule
from botsieve.session import materialize, create_scratch_dir
from botsieve.sources.tables import read_labels, read_requests

# Labels assigned at or after this cutoff are held out from training.
TRAIN_BEFORE = int(datetime(2024, 10, 28, tzinfo=UTC).timestamp())


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    rule: Rule = DEFAULT_RULE,
    work_dir: str | None = None,
    train_before: int = TRAIN_BEFORE,
) -> DataFrame:
    """Train a classifier on pre-cutoff labels and score every IP, which also detects slow and distributed bots."""
    labels = split_labels(read_labels(spark, data_dir), train_before)
    ip_stats = materialize(
        compute_ip_stats(read_requests(spark, data_dir), rule).join(
            labels, "ip", "left"
        )
    )
    classifier = BotClassifier(
        f"{work_dir or create_scratch_dir(spark, 'classifier')}/model", IP_FEATURES
    )
    classifier.train(ip_stats.filter("role = 'train'"))
    return classifier.score(ip_stats).selectExpr(
        "ip", "label", "coalesce(role, 'unlabelled') AS role", "score"
    )


def ip_behaviour_clusters(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Cluster IPs into five groups by behaviour, without using labels."""
    return cluster_ips(read_requests(spark, data_dir), rule)


def ip_anomaly_scores(
    spark: SparkSession, data_dir: str, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Compute an anomaly score for each IP. Labels are joined for comparison and do not affect the score."""
    scored = score_anomalies(compute_ip_stats(read_requests(spark, data_dir), rule))
    return scored.join(read_labels(spark, data_dir), "ip", "left").select(
        "ip", "requests", "label", "score"
    )
