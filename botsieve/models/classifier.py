"""Supervised bot classification, trained on labelled IP addresses."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.models.features import as_vector
from botsieve.session import materialize, observe
from botsieve.sources.versions import VersionedFolder

NUM_TREES = 30
MAX_TREE_DEPTH = 5
NEUTRAL_SCORE = 0.5


class BotClassifier:
    """A random forest over a set of features, persisted at ``model_path`` so that other jobs can score with it."""

    def __init__(self, model_path: str, features: Mapping[str, str]) -> None:
        self.model_path = model_path
        self.features = features

    def train(self, examples: DataFrame, seed: int = 0) -> None:
        """Train on rows whose ``label`` is ``bot`` or ``human``, and save a new model version under ``model_path``.

        If either class is missing, the version is saved without a forest and scores every row as ``NEUTRAL_SCORE``.
        """
        training_df = examples.select(
            F.expr("double(label = 'bot') AS label"),
            as_vector(self.features).alias("features"),
        )
        training_df, label_metrics = observe(
            training_df, both=F.expr("min(label) < max(label)")
        )
        training_df = materialize(training_df)
        with VersionedFolder(
            examples.sparkSession, self.model_path
        ).adding() as version:
            version.make()
            if label_metrics.get["both"]:
                forest = RandomForestClassifier(
                    numTrees=NUM_TREES,
                    maxDepth=MAX_TREE_DEPTH,
                    minInstancesPerNode=3,
                    seed=seed,
                )
                forest.fit(training_df).save(version.child("forest").path)

    def score(self, df: DataFrame) -> DataFrame:
        """Load the latest model and add ``score``, from 0 (human) to 1 (bot). Supports streaming DataFrames."""
        return self.load(df.sparkSession)(df)

    def load(self, spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
        """Load the latest model once and return a reusable scoring function equivalent to ``score``."""
        version = VersionedFolder(spark, self.model_path).newest()
        if version is None:
            raise FileNotFoundError(f"no model has been trained in {self.model_path}")
        forest_dir = version.child("forest")
        if not forest_dir.exists():
            return lambda df: df.withColumn("score", F.lit(NEUTRAL_SCORE))
        model = (
            RandomForestClassificationModel.load(forest_dir.path)
            .setPredictionCol("")
            .setRawPredictionCol("")
        )
        return partial(self._apply, model)

    def _apply(
        self, model: RandomForestClassificationModel, df: DataFrame
    ) -> DataFrame:
        predictions = model.transform(
            df.withColumn("features", as_vector(self.features))
        )
        return predictions.withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        ).drop("features", "probability")


def split_labels(labels: DataFrame, train_before: int) -> DataFrame:
    """Add ``role``: ``train`` for labels assigned before ``train_before`` (epoch seconds), otherwise ``test``."""
    return labels.selectExpr(
        "ip",
        "label",
        f"if(unix_seconds(labelled_at) < {train_before}, 'train', 'test') AS role",
    )
