"""Mix sources to target weights by hash-based sampling, using built-in Spark functions.

Each document gets a sampling hash (``draw``) from its id. A source is repeated for as many full epochs as fit its
target, plus one extra copy of the documents whose hash is below the source's threshold. Thresholds come from
histograms of size by hash prefix, refining only the bucket that contains the target. Documents are never sorted or
partitioned by source, so skewed source sizes add no cost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.frames import Workspace, column, pack_row, unpack_row
from botsieve.operators.joins import LookupTable
from botsieve.session import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A budget of ``budget_ratio`` times the total size is split by ``weights``, a table of ``source`` and ``weight``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each
    source's sample is within half a document of its target, and a larger budget selects a superset of a smaller one.

    Null is treated as a regular source. Sources without a positive weight get no copies, and a null size counts as 0.
    Rows with the same source and id, including a null id, are sampled together. Other columns pass through unless
    an output column has the same name. Empty input returns an empty DataFrame.
    """
    packed = pack_row(
        docs,
        source=F.struct(column(source_col).alias("name")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), column(id_col)), 64 - SAMPLE_HASH_BITS
        ),
    )
    with Workspace(docs.sparkSession, "mix") as workspace:
        doc_metadata = workspace.store(packed.drop("row"))
        targets = _compute_source_targets(
            doc_metadata, weights, budget_ratio, max_epochs
        )
        plan = LookupTable(
            targets.join(
                _compute_sampling_thresholds(doc_metadata, targets), "source", "left"
            ),
            "source",
        )
    copies = F.col("epochs") + (F.col("draw") < F.coalesce("threshold", F.lit(0))).cast(
        "long"
    )
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        plan.join_to(packed), output_cols | {"copies": copies.cast("int")}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row, with its columns unchanged, repeated as many times as ``plan_mix`` specifies."""
    packed = pack_row(docs, doc_id=column(id_col), source=column(source_col), size=size)
    plan = plan_mix(packed, weights, F.col("size"), budget_ratio, max_epochs, seed)
    return unpack_row(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _compute_source_targets(
    doc_metadata: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full ``epochs`` and a remainder (``rest``)."""
    weights = weights.groupBy(F.expr("struct(source AS name) AS source")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    sources = materialize(
        doc_metadata.groupBy("source")
        .agg(F.expr("sum(size) AS source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.expr("greatest(weight, 0D)"))
    )
    size_cap = F.col("source_size") * float(max_epochs)
    unit_budget = _budget_per_unit_weight(sources, budget_ratio, size_cap)
    return sources.withColumn(
        "target", F.least(size_cap, F.col("weight") * unit_budget)
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _budget_per_unit_weight(
    sources: DataFrame, budget_ratio: float, size_cap: Column
) -> float:
    """Return the budget per unit of weight after redistributing the excess from capped sources."""
    unit_budget = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * unit_budget
        remaining_budget = F.sum("source_size") * float(budget_ratio) - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        next_unit_budget = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_unit_budget is None or next_unit_budget <= unit_budget:
            return unit_budget
        unit_budget = next_unit_budget


def _compute_sampling_thresholds(
    doc_metadata: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source with a remainder (``rest``), find the hash threshold whose sampled size is closest to it."""
    search_buckets = LookupTable(
        targets.filter("rest > 0").selectExpr("source", "0L AS bucket", "rest"),
        "source",
        "bucket",
    )
    bucket_window = Window.partitionBy("source").orderBy("bucket")
    resolved_dfs = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = search_buckets.join_to(
            doc_metadata.withColumn(
                "bucket", F.shiftright("draw", shift + BUCKET_BITS)
            ),
            "inner",
        )
        histogram = candidates.groupBy(
            "source", "rest", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.expr("sum(size) AS size"),
            F.expr("min(draw) AS first_draw"),
            F.expr("max(draw) AS last_draw"),
        )
        preceding_size = F.sum("size").over(bucket_window) - F.col("size")
        boundary_buckets = materialize(
            histogram.withColumn("rest", F.col("rest") - preceding_size).filter(
                "rest >= 0 AND rest < size"
            )
        )
        resolved_dfs.append(boundary_buckets.filter("first_draw = last_draw"))
        unresolved = boundary_buckets.filter("first_draw < last_draw").select(
            "source", "bucket", "rest"
        )
        search_buckets = LookupTable(unresolved, "source", "bucket")
        if not search_buckets.count:
            break
    return reduce(DataFrame.union, resolved_dfs).selectExpr(
        "source", "first_draw + int(2 * rest >= size) AS threshold"
    )
