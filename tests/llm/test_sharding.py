"""Test sharding invariants and compare permutations with a reference Fisher-Yates shuffle."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from botsieve.llm.queries import shuffled_shards
from botsieve.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    assert_no_python_udfs,
    assert_columns_preserved,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset


def assert_shards_balanced_and_contiguous(sharded, num_shards):
    counts = Counter(sharded["shard"].to_pylist())
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert_same_rows(
        sharded.select(["shard", "slot"]),
        [(shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])],
    )


def test_fisher_yates_matches_sequential_swaps(spark):
    cases_df = spark.range(400).selectExpr(
        "id AS seed", "int(if(id = 0, 5000, 1 + id % 40)) AS count"
    )
    swap_indices_expr = F.expr(
        "transform(sequence(0, count - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swap_indices, positions in cases_df.select(
        swap_indices_expr, fisher_yates(F.col("count"), F.col("seed"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(880 < row["count"] < 1120 for row in counts)


def test_shuffled_shards_stores_each_document_once(spark, any_corpus):
    sharded = shuffled_shards(spark, any_corpus).toArrow()
    assert_shards_balanced_and_contiguous(sharded, 40)
    contents = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(any_corpus).items()
    }
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert_same_rows(sharded.drop_columns(["shard", "slot"]), expected)


def test_order_depends_only_on_seed(spark):
    docs_df = create_texts_df(spark, [(n, "same") for n in range(500)])
    sharded_df = shuffle_into_shards(docs_df, 3, seed=1, bucket_bytes=30_000)
    assert_no_python_udfs(sharded_df)
    assignments = to_multiset(sharded_df)
    assert assignments == to_multiset(
        shuffle_into_shards(docs_df.repartition(7), 3, seed=1, bucket_bytes=30_000)
    )
    assert (
        assignments
        & to_multiset(shuffle_into_shards(docs_df, 3, seed=2, bucket_bytes=30_000))
    ).total() < 10


def test_duplicates_spread_across_shards_and_files_are_sorted_by_slot(spark, tmp_path):
    rows = (
        [(n, "own") for n in range(400)]
        + 300 * [(7, "copy")]
        + [(None, "a"), (None, "b"), (None, None)]
    )
    docs_df = with_conflicting_columns(create_texts_df(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    written = write_shards(docs_df, str(tmp_path / "shards"), 4).toArrow()
    assert_columns_preserved(written)
    assert_shards_balanced_and_contiguous(written, 4)
    assert_same_rows(written.select(["doc_id", "text"]), rows)
    assert all(
        50 < to_multiset(written.select(["shard", "text"]))[shard, "copy"] < 100
        for shard in range(4)
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_rows_with_duplicate_ids_preserve_values_of_any_type(spark):
    exprs = ["hex(text)", "unix_micros(seen_at)", "tags['n']", "to_json(extra)"]
    # The invalid UTF-8 bytes are synthetic test data.
    docs_df = spark.range(32).selectExpr(
        "7L AS doc_id",
        "string(if(id % 2 = 0, x'FE', x'FF')) AS text",
        "timestamp_micros(id div 2 % 2) AS seen_at",
        "map('n', id div 4 % 2) AS tags",
        "parse_json(string(id div 8 % 2)) AS extra",
    )
    sharded_df = shuffle_into_shards(docs_df, 3)
    assert_shards_balanced_and_contiguous(
        sharded_df.select("shard", "slot").toArrow(), 3
    )
    assert_same_rows(sharded_df.selectExpr(*exprs), docs_df.selectExpr(*exprs))
