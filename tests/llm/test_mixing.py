"""Test source mixing against exact water-filling allocation and a full sort by sampling hash."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from botsieve.llm.mixing import mix_sources, plan_mix
from botsieve.llm.queries import source_mix
from tests.llm.support import (
    assert_no_python_udfs,
    assert_columns_preserved,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df

ITEMS_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes, weights, budget, max_epochs):
    allocations = {
        source: Fraction(budget)
        * weights[source]
        / sum(weights[other] for other in sizes)
        for source in sizes
    }
    capped_targets = {
        source: max_epochs * size
        for source, size in sizes.items()
        if allocations[source] > max_epochs * size
    }
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return (
        capped_targets
        | compute_expected_targets(
            uncapped_sizes, weights, budget - sum(capped_targets.values()), max_epochs
        )
        if capped_targets
        else allocations
    )


def test_source_mix_meets_targets(spark, any_corpus):
    rows = source_mix(spark, any_corpus).collect()
    texts = read_texts(any_corpus)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    )
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    for source, target in compute_expected_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_refined_thresholds_match_full_sort(spark, no_broadcast):
    rng = random.Random(2)
    items_df = create_df(
        spark,
        [(n, "hot" if n % 4 else None, rng.randrange(50)) for n in range(40_000)],
        ITEMS_SCHEMA,
    )
    plan_df = plan_mix(
        items_df,
        create_df(spark, [("hot", 2.0), (None, 1.0)], WEIGHTS_SCHEMA),
        F.col("tokens"),
        budget_ratio=0.6,
    )
    assert_no_python_udfs(plan_df)
    rows = (
        plan_df.orderBy(F.expr("shiftrightunsigned(xxhash64(0, doc_id), 4)"))
        .toArrow()
        .to_pylist()
    )
    for source in ("hot", None):
        source_rows = [row for row in rows if row["source"] == source]
        copies = [row["copies"] for row in source_rows]
        assert copies == sorted(copies, reverse=True)
        min_error = min(
            abs(total - round(source_rows[0]["target"]))
            for total in accumulate(row["size"] for row in source_rows)
        )
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - round(source_rows[0]["target"])
            )
            == min_error
        )


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 7),
        (2, "a", None),
        (3, "unweighted", 9),
        (4, "negative", 9),
    ]
    weights_df = create_df(
        spark,
        [("a", 1.0), ("a", 1.0), ("negative", -1.0), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    items_df = with_conflicting_columns(
        create_df(spark, rows, ITEMS_SCHEMA)
    ).withColumn("size", F.lit("mine"))
    mixed = mix_sources(
        items_df, weights_df, F.col("tokens"), budget_ratio=10, max_epochs=3
    ).toArrow()
    assert mixed.schema.names == items_df.columns and set(
        mixed["size"].to_pylist()
    ) == {"mine"}
    assert_columns_preserved(mixed)
    assert Counter(mixed["doc_id"].to_pylist()) == {1: 6, None: 3, 2: 3}
