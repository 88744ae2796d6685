"""SimHash near-duplicate detection with deletion-variant signatures.

Fingerprints within Hamming distance k differ by at most one bit in at least one of k // 2 + 1 segments. Each
fingerprint is therefore indexed under every single-bit wildcard variant of every segment. Fingerprints are bucketed
by signature, and Hamming distance is verified within each bucket. A bucket emits at most one edge per member rather
than every matching pair.

Identical fingerprints are deduplicated first. Buckets that are still oversized are split by applying the same scheme
to the bits not fixed by their signature, so no matches are lost.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from botsieve.llm.frames import Workspace, column, document_key, pack_row, unpack_row
from botsieve.llm.text import null_to_empty
from botsieve.llm.workers import ship_library, rebatch_by_key
from botsieve.operators.graph import connected_components
from botsieve.operators.joins import LookupTable
from botsieve.session import stage_as_parquet

FINGERPRINT_BITS = 64
SHINGLE_BATCH_SIZE = 1 << 15
# Oversized buckets are detected from a sample in which a bucket at the size limit has about this many members.
# Sampling only affects how work is divided: every bucket is either verified or split, with all its members.
MEMBER_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. ``bucket_size`` affects performance only, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_size: int = 8192

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 <= self.max_distance < FINGERPRINT_BITS // 2
            and self.bucket_size > 1
        ):
            raise ValueError(
                f"need shingle_words > 0, 0 <= max_distance < {FINGERPRINT_BITS // 2} and bucket_size > 1"
            )

    @property
    def segments(self) -> int:
        """Number of segments needed for any matching pair to differ by at most one bit in some segment."""
        return self.max_distance // 2 + 1


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows each produce an output row. Rows with
    a null id are also matched, but ``component_id`` is null only if the component has no other id. Other columns are
    ignored. Empty input produces empty output.
    """
    components_df = _with_component_min_key(docs, simhash, id_col, text_col)
    return components_df.selectExpr(
        "document.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each ``find_near_duplicates`` component, preserving all columns."""
    components_df = _with_component_min_key(docs, simhash, id_col, text_col)
    duplicate_lookup = LookupTable(
        components_df.groupBy("document", F.expr("document = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "document",
    )
    flagged_df = duplicate_lookup.join_to(
        pack_row(docs, document=document_key(id_col, text_col))
    )
    deduped_df = flagged_df.filter("stays IS NULL")
    if not duplicate_lookup.rows.filter("stays").isEmpty():
        deduped_df = deduped_df.union(
            flagged_df.filter("stays").dropDuplicates(["document"])
        )
    return unpack_row(deduped_df)


def fingerprint(text: Column, simhash: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the SimHash fingerprint: the bits set in over half of the XXH64 shingle hashes, including repeats.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle counts as one shingle.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), simhash) for text in texts], pa.int64()
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHashConfig, workspace: Workspace
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""

    @F.arrow_udf("array<long>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        return pa.array(
            [variant_masks(mask, simhash.segments) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    signature = F.expr("xxhash64(mask, fingerprint & mask)")
    sample_interval = max(1, simhash.bucket_size // MEMBER_SAMPLE_SIZE)
    # Each segment needs at least two free bits: one to wildcard and one to fix.
    can_split = F.bit_count(F.bitwise_not("mask")) >= 2 * simhash.segments
    build_edges = partial(_link_buckets, max_distance=simhash.max_distance)

    initial_masks = F.array(
        *(F.lit(mask).cast("long") for mask in variant_masks(0, simhash.segments))
    )
    entries_df = fingerprints.select(
        "fingerprint", F.explode(initial_masks).alias("mask")
    )
    edge_dfs = []
    while True:
        sample_df = entries_df.filter(
            can_split & (F.xxhash64("fingerprint") % sample_interval == 0)
        )
        counts_df = sample_df.groupBy(signature.alias("signature")).count()
        oversized_buckets = LookupTable(
            counts_df.filter(F.col("count") * sample_interval > simhash.bucket_size),
            "signature",
        )
        flagged_df = oversized_buckets.join_to(
            entries_df.withColumn("signature", signature)
        )
        partitioned_df = (
            flagged_df.filter("count IS NULL")
            .select("fingerprint", "mask")
            .repartition(signature)
        )
        buckets_df = partitioned_df.select(
            signature.alias("signature"), "fingerprint"
        ).sortWithinPartitions("signature")
        edge_dfs.append(
            buckets_df.mapInArrow(build_edges, "fingerprint LONG, other LONG")
        )
        if not oversized_buckets.count:
            return reduce(DataFrame.union, edge_dfs).distinct()
        split_df = flagged_df.filter("count IS NOT NULL").select(
            "fingerprint", F.explode(refine_masks_udf("mask")).alias("mask")
        )
        entries_df = workspace.store(split_df.distinct())


@cache
def variant_masks(fixed: int, segments: int) -> list[int]:
    """Return signed signature masks, each covering the ``fixed`` bits plus all but one bit of a segment of the rest."""
    free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    masks = []
    for i in range(segments):
        segment = free_bits[
            i * len(free_bits) // segments : (i + 1) * len(free_bits) // segments
        ]
        masks += [fixed + sum(segment) - wildcard for wildcard in segment]
    return [
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    ]


def _with_component_min_key(
    docs: DataFrame, simhash: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint``, and the minimum key in its component as ``first``."""
    ship_library(docs.sparkSession)
    hashed_df = docs.select(
        document_key(id_col, text_col), fingerprint(column(text_col), simhash)
    )
    staged_df = stage_as_parquet(hashed_df.toDF("document", "fingerprint"))
    with Workspace(docs.sparkSession, "simhash") as workspace:
        distinct_df = workspace.store(
            staged_df.groupBy("fingerprint").agg(
                F.min("document").alias("first"), F.count("*").alias("copies")
            )
        )
        components_df = connected_components(
            link_fingerprints(distinct_df, simhash, workspace)
        ).toDF("fingerprint", "leader")
        duplicates_df = workspace.store(
            distinct_df.join(components_df, "fingerprint", "left")
            .filter("copies > 1 OR leader IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(leader, fingerprint) AS leader"
            )
        )
        min_key_by_component = LookupTable(
            duplicates_df.groupBy("leader").agg(F.min("first").alias("first")), "leader"
        )
        min_key_by_fingerprint = LookupTable(
            min_key_by_component.join_to(duplicates_df.drop("first")).drop("leader"),
            "fingerprint",
        )
    return min_key_by_fingerprint.join_to(staged_df).withColumn(
        "first", F.coalesce("first", "document")
    )


def _compute_fingerprint(text: bytes, simhash: SimHashConfig) -> int:
    words = text.lower().split()
    shingle_size = min(simhash.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(shingle_size)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(simhash.seed))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join rows that are sorted by signature, and yield a spanning forest of the pairs within ``max_distance``."""
    for batch in rebatch_by_key(batches, "signature"):
        signatures = batch["signature"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(signatures, signatures, "right")
        indices = np.arange(len(batch))
        parents = indices.copy()
        left, offset = indices, 1
        while len(left := left[left + offset < bucket_ends[left]]):
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            _union_sets(parents, matches, matches + offset)
            offset += 1
        non_roots = indices[parents != indices]
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_roots],
                "other": fingerprints[_find_roots(parents, non_roots)],
            }
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
