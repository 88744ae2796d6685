"""Test SimHash near-deduplication against brute-force pairwise Hamming distances."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from botsieve.llm.frames import Workspace
from botsieve.llm.queries import near_duplicate_groups
from botsieve.llm.simhash import SimHashConfig, drop_near_duplicates, link_fingerprints
from botsieve.llm.workers import ship_library
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(bit_strings)]
            for bit_column in zip(*bit_strings, strict=True)
        ),
        2,
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def test_near_duplicate_groups_match_reference_components(spark, any_corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts(any_corpus).items()
    }
    components = reference_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 3)
    )
    min_id_by_component = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_component[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicate_groups(spark, any_corpus), expected)


@pytest.mark.parametrize(
    "simhash",
    [SimHashConfig(), SimHashConfig(max_distance=5), SimHashConfig(bucket_size=40)],
    ids=repr,
)
def test_edges_preserve_connectivity_with_skewed_buckets(spark, configure, simhash):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(8)

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(
            1 << position for position in rng.sample(positions, num_bits)
        )

    centres = [rng.getrandbits(64) for _ in range(100)]
    same_upper_half = [flip_random_bits(centres[0], 16, range(32)) for _ in range(60)]
    fingerprints = {*centres, *same_upper_half}
    fingerprints |= {
        flip_random_bits(value, simhash.max_distance + rng.randint(-1, 1))
        for value in sorted(fingerprints)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    ship_library(spark)
    with Workspace(spark, "test") as workspace:
        fingerprints_df = create_df(
            spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
        )
        edges = link_fingerprints(fingerprints_df, simhash, workspace).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, simhash.max_distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    ship_library(spark)
    with Workspace(spark, "test") as workspace:
        edges = link_fingerprints(
            spark.range(512).toDF("fingerprint"), SimHashConfig(), workspace
        ).collect()
    assert len(set(reference_connected_components(range(512), edges).values())) == 1
    assert len(edges) < 6 * 512 < len(find_pairs_within_distance(range(512), 3)) / 20


def test_keeps_one_row_per_near_duplicate_group(spark, no_broadcast):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text.replace("the", "THE") + " more"),
        (None, long_text),
        (8, "b"),
        (8, "b"),
        (9, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [*rows, (None, "c")])
    ).withColumn("fingerprint", F.lit("mine"))
    deduped = drop_near_duplicates(docs_df).toArrow()
    assert_columns_preserved(deduped)
    assert_same_rows(
        deduped.select(["doc_id", "fingerprint"]),
        [(doc_id, "mine") for doc_id in (3, 8, 7, None)],
    )
