"""Test histogram-based top-k selection against brute-force scoring and sorting."""

import random

import pytest

from botsieve.llm.top_k import MAX_MAGNITUDE, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def brute_force_top_k(queries, rows, k, skip_own_id=True):
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        dot_products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-max(-MAX_MAGNITUDE, min(dot_product, MAX_MAGNITUDE)), vec_id)
            for dot_product, vec_id in dot_products
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_breaks_ties_by_lowest_id_across_waves_blocks_and_stripes(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("botsieve.llm.top_k.BLOCKS_PER_WAVE", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    rows = [
        (n, [9, 9, 9] if n % 3 == 0 else rng.choices(range(-9, 10), k=3))
        for n in range(-50, 250)
    ]
    rng.shuffle(rows)
    queries = rows[:30]
    result_df = top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        5,
        block_size=8,
        stripe_size=150,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


@pytest.mark.parametrize("slope", [-1, 0, 1])
def test_handles_decreasing_constant_and_increasing_scores(spark, configure, slope):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = [(3000 - n, [slope * (n // 4), 1]) for n in range(3000)]
    queries = [(1, [1, 0]), (1500, [7, -2]), (3000, [0, 0])]
    result_df = top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        10,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 10))


@pytest.mark.parametrize("component", [2**12 - 1, 2**12, 2**26, 2**29])
def test_scores_are_exact_at_and_beyond_float_precision(spark, component):
    rows = [(n, [component, n % 7, 1]) for n in range(20)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 3), brute_force_top_k(rows, rows, 3)
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-3]),
        (2, []),
        (3, [4, -5, 6]),
        (6, [2**40]),
        (7, [-(2**41)]),
    ]
    invalid_rows = [(None, [1]), (4, None), (5, [1, None])]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 10, skip_own_id=False),
        brute_force_top_k(valid_rows, valid_rows, 10, False),
    )


def test_rejects_floating_point_embeddings(spark):
    vectors_df = create_df(
        spark, [(1, [0.5])], "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    with pytest.raises(TypeError, match="quantize"):
        top_k_search(vectors_df, vectors_df, 1)
