"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, but the full set of scores is never materialized, shuffled or sorted. Each
pass builds a score histogram per query. Spark merges the partial histograms from all tasks and finds the bin that
contains the kth score, and the next pass refines that bin. Once the kth score is known, a final pass keeps the
candidates that score at least as high.

The work is partitioned as a grid: each task buffers one bounded block of queries and streams one stripe of rows.
Blocks are processed in small waves, so the number of row replicas on disk does not grow with the number of queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.frames import Workspace, column
from botsieve.llm.workers import ship_library
from botsieve.session import observe, stage_as_parquet

BIN_BITS = 8
NUM_BINS = 1 << BIN_BITS
BLOCKS_PER_WAVE = 8
TILE_QUERIES = 256
TILE_ROWS = 1024
# Components and scores are clamped to this magnitude so that scores and their differences fit in 64 bits.
MAX_MAGNITUDE = 2**61
# Dtypes for matrix multiplication, fastest first, with the magnitude below which each represents integers exactly.
EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: math.inf}
INTEGER_TYPE_BOUNDS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": math.inf,
}


@dataclass(frozen=True)
class SearchParams:
    """Search parameters passed to each task. All scores lie between ``-bound`` and ``bound``."""

    k: int
    bound: int
    skip_own_id: bool


@dataclass(frozen=True)
class PartitionGrid:
    """Partition layout: the number of query blocks and the number of row stripes."""

    blocks: int
    stripes: int

    def deal(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per (block, stripe) pair, with queries sorted before rows in each."""
        num_cells = self.blocks * self.stripes
        first_cell = F.pmod(F.xxhash64("number"), F.lit(self.blocks)) * self.stripes
        stripe = F.pmod(F.xxhash64("number"), F.lit(self.stripes))
        queries = queries.withColumn(
            "cell", F.explode(F.sequence(first_cell, first_cell + self.stripes - 1))
        )
        rows = rows.withColumn(
            "cell",
            F.explode(F.sequence(stripe, F.lit(num_cells - 1), F.lit(self.stripes))),
        )
        grid_df = queries.unionByName(rows, allowMissingColumns=True).repartitionById(
            num_cells, F.col("cell").cast("int")
        )
        return grid_df.drop("cell").sortWithinPartitions(F.col("floor").isNull())


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or to null if x is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * float(scale)
        clamped = F.greatest(
            F.least(scaled, F.lit(MAX_MAGNITUDE)), F.lit(-MAX_MAGNITUDE)
        )
        return F.when(F.abs(component) < math.inf, F.floor(clamped))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 8192,
    stripe_size: int = 262_144,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ids and vectors must be integers so that scores are exact; see ``quantize``. Ties are broken by ascending id. A
    query with fewer than ``k`` candidates returns them all. ``block_size`` and ``stripe_size`` only affect
    partitioning.

    Rows and queries with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded, and
    scores are clamped to ``MAX_MAGNITUDE``. Queries are deduplicated, while duplicate rows remain separate
    candidates. Other columns are ignored, and either DataFrame may be empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    ship_library(spark)
    with Workspace(spark, "top-k") as workspace:
        queries, num_queries, max_query_norm = _store(
            _filter_valid_vectors(queries, id_col, vector_col).distinct(), workspace
        )
        rows, num_rows, max_row_norm = _store(
            _filter_valid_vectors(rows, id_col, vector_col), workspace
        )
        # The margin covers floating-point rounding error in the two norms.
        search = SearchParams(
            k,
            min(
                math.ceil(max_query_norm * max_row_norm * (1 + 1e-9)) + 1, MAX_MAGNITUDE
            ),
            skip_own_id,
        )
        # No component exceeds its vector's norm, so the largest norm gives the narrowest safe type for the shuffle.
        element_type = next(
            name
            for name, limit in INTEGER_TYPE_BOUNDS.items()
            if max(max_query_norm, max_row_norm) < limit
        )
        downcast_vector = F.col("vector").cast(f"array<{element_type}>")
        queries, rows = queries.withColumn("vector", downcast_vector), rows.withColumn(
            "vector", downcast_vector
        )

        num_waves = max(1, math.ceil(num_queries / (block_size * BLOCKS_PER_WAVE)))
        num_blocks = max(1, math.ceil(num_queries / (block_size * num_waves)))
        num_stripes = max(
            math.ceil(num_rows / stripe_size),
            math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
        )
        grid = PartitionGrid(num_blocks, num_stripes)
        wave_id = F.pmod(F.hash("number"), F.lit(num_waves))
        results = [
            _select_top_k(queries.filter(wave_id == i), rows, search, grid, workspace)
            for i in range(num_waves)
        ]
        return stage_as_parquet(reduce(DataFrame.union, results))


def _select_top_k(
    queries: DataFrame,
    rows: DataFrame,
    search: SearchParams,
    grid: PartitionGrid,
    workspace: Workspace,
) -> DataFrame:
    """Compute the top k for one wave of queries. Each pass tightens ``floor``, a lower bound on the kth score."""
    queries = queries.withColumn("floor", F.lit(-search.bound).cast("long"))
    for shift in [*range((2 * search.bound).bit_length() - BIN_BITS, 0, -BIN_BITS), 0]:
        build_histograms = partial(_build_score_histograms, search=search, shift=shift)
        bin_counts = grid.deal(queries, rows).mapInArrow(
            build_histograms, "number LONG, edge LONG, count LONG"
        )
        queries = workspace.store(_raise_lower_bounds(queries, bin_counts, search.k))

    filter_scores = partial(_filter_candidate_scores, search=search)
    candidates = grid.deal(queries, rows).mapInArrow(
        filter_scores, "number LONG, query_id LONG, vec_id LONG, score LONG"
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return workspace.store(
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            f"rank <= {search.k}"
        )
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    vectors = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    if not vectors.dtypes[1][1].endswith("int>"):
        raise TypeError(f"{vector_col} must be an array of integers; quantize it first")
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))"
    )
    with_norms = vectors.select(
        "id", F.col("vector").cast("array<long>"), squared_norm.alias("squared")
    )
    return with_norms.filter("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _store(vectors: DataFrame, workspace: Workspace) -> tuple[DataFrame, int, float]:
    """Materialize the vectors with a surrogate key, ``number``. Return them with their count and maximum norm."""
    vectors, metrics = observe(
        vectors, count=F.count("*"), longest=F.expr("coalesce(sqrt(max(squared)), 0)")
    )
    stored = workspace.store(
        vectors.select(F.monotonically_increasing_id().alias("number"), "id", "vector")
    )
    return stored, metrics.get["count"], metrics.get["longest"]


def _raise_lower_bounds(queries: DataFrame, bin_counts: DataFrame, k: int) -> DataFrame:
    """Raise each ``floor`` to the highest bin edge with at least k scores at or above it, if there is one."""
    histograms = bin_counts.groupBy("number", "edge").agg(F.sum("count").alias("count"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("number").orderBy(F.desc("edge"))
    )
    eligible_bins = histograms.withColumn("reaching", cumulative_count).filter(
        F.col("reaching") >= k
    )
    edges = eligible_bins.groupBy("number").agg(F.max("edge").alias("edge"))
    return (
        queries.join(edges, "number", "left")
        .withColumn("floor", F.coalesce("edge", "floor"))
        .drop("edge")
    )


class _GridCell:
    """One task's input: a block of queries buffered in chunks, and an iterator over the rows to score.

    Each query has a pruning threshold in ``cuts``, below which a score cannot be in its top k. The threshold starts
    at the query's ``floor``, and the consumer of ``hits`` raises it as soon as k better scores are known. Nearly all
    scores are therefore discarded with a single comparison.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], search: SearchParams) -> None:
        self._search = search
        self._rows = batches = iter(batches)
        self.queries: list[pa.RecordBatch] = []
        for batch in batches:
            queries = batch.slice(0, len(batch) - batch["floor"].null_count)
            self.queries += [
                queries.slice(start, TILE_QUERIES)
                for start in range(0, len(queries), TILE_QUERIES)
            ]
            if len(queries) < len(batch):
                self._rows = chain([batch.slice(len(queries))], batches)
                break
        self.cuts = [chunk["floor"].to_numpy().copy() for chunk in self.queries]

    def hits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (chunk index, query indices, row ids, scores) per tile, for scores at or above their threshold."""
        exact_dtype = next(
            dtype
            for dtype, limit in EXACT_INTEGER_LIMITS.items()
            if self._search.bound < limit
        )
        chunks = [
            (_to_matrix(chunk["vector"], exact_dtype), chunk["id"].to_numpy())
            for chunk in self.queries
        ]
        for batch in self._rows:
            for start in range(0, len(batch), TILE_ROWS):
                tile = batch.slice(start, TILE_ROWS)
                rows = _to_matrix(tile["vector"], exact_dtype)
                row_ids = tile["id"].to_numpy()
                for chunk_idx, (queries, query_ids) in enumerate(chunks):
                    scores = self._scores(queries, rows)
                    hit_idx = np.flatnonzero(
                        scores >= self.cuts[chunk_idx].astype(exact_dtype)[:, None]
                    )
                    query_idx = hit_idx // len(tile)
                    hits = (
                        query_idx,
                        row_ids[hit_idx - query_idx * len(tile)],
                        scores.take(hit_idx).astype(np.int64),
                    )
                    if (
                        self._search.skip_own_id
                        and (is_self_match := query_ids[query_idx] == hits[1]).any()
                    ):
                        hits = tuple(values[~is_self_match] for values in hits)
                    yield chunk_idx, *hits

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        shared_dims = min(queries.shape[1], rows.shape[1])
        queries = queries[:, :shared_dims]
        rows_transposed = rows[:, :shared_dims].T
        scores = queries @ rows_transposed
        if self._search.bound < MAX_MAGNITUDE:
            return scores
        # Integer overflow wraps silently, so detect out-of-range scores with an approximate floating-point product.
        approx = queries.astype(np.float64) @ rows_transposed
        return np.where(
            abs(approx) < 2 * MAX_MAGNITUDE,
            scores.clip(-MAX_MAGNITUDE, MAX_MAGNITUDE),
            np.sign(approx).astype(int) * MAX_MAGNITUDE,
        )


def _to_matrix(vectors: pa.ListArray, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_score_histograms(
    batches: Iterable[pa.RecordBatch], search: SearchParams, shift: int
) -> Iterator[pa.RecordBatch]:
    """Build a histogram per query, with bins of width ``1 << shift`` starting at ``floor``, plus an overflow bin.

    A bin below this task's local top k cannot contain the global kth score, so it is neither updated nor emitted.
    """
    cell = _GridCell(batches, search)
    lower_bounds = [thresholds.copy() for thresholds in cell.cuts]
    histograms = [
        np.zeros((len(queries), NUM_BINS + 1), np.int64) for queries in cell.queries
    ]
    for chunk_idx, query_idx, _, scores in cell.hits():
        bin_idx = np.minimum(
            (scores - lower_bounds[chunk_idx][query_idx]) >> shift, NUM_BINS
        )
        np.add.at(
            histograms[chunk_idx].reshape(-1), query_idx * (NUM_BINS + 1) + bin_idx, 1
        )
        updated_idx = np.flatnonzero(np.bincount(query_idx))
        bins_above_kth = (
            histograms[chunk_idx][updated_idx, :0:-1].cumsum(axis=1) < search.k
        ).sum(axis=1)
        cell.cuts[chunk_idx][updated_idx] = lower_bounds[chunk_idx][updated_idx] + (
            (NUM_BINS - bins_above_kth) << shift
        )
    for queries, histogram, chunk_bounds, thresholds in zip(
        cell.queries, histograms, lower_bounds, cell.cuts, strict=True
    ):
        query_idx, bin_idx = np.nonzero(histogram)
        edges = chunk_bounds[query_idx] + (bin_idx << shift)
        bins = {
            "number": queries["number"].take(query_idx),
            "edge": edges,
            "count": histogram[query_idx, bin_idx],
        }
        yield pa.record_batch(bins).filter(edges >= thresholds[query_idx])


def _filter_candidate_scores(
    batches: Iterable[pa.RecordBatch], search: SearchParams
) -> Iterator[pa.RecordBatch]:
    """Yield each query's local top k scores at or above ``floor``. Among ties, only the k smallest ids can qualify."""
    cell = _GridCell(batches, search)
    candidates = [np.empty((3, 0), np.int64) for _ in cell.queries]
    threshold_ids = [
        np.full(len(queries), np.iinfo(np.int64).max) for queries in cell.queries
    ]
    for chunk_idx, query_idx, row_ids, scores in cell.hits():
        is_better = (scores > cell.cuts[chunk_idx][query_idx]) | (
            row_ids <= threshold_ids[chunk_idx][query_idx]
        )
        if is_better.any():
            hits = np.hstack(
                [
                    candidates[chunk_idx],
                    [row_ids[is_better], -scores[is_better], query_idx[is_better]],
                ]
            )
            row_ids, neg_scores, query_idx = hits = hits[:, np.lexsort(hits)]
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            candidates[chunk_idx], is_kth = (
                hits[:, ranks < search.k],
                ranks == search.k - 1,
            )
            (
                cell.cuts[chunk_idx][query_idx[is_kth]],
                threshold_ids[chunk_idx][query_idx[is_kth]],
            ) = (-neg_scores[is_kth], row_ids[is_kth])
    for queries, (row_ids, neg_scores, query_idx) in zip(
        cell.queries, candidates, strict=True
    ):
        query_keys, query_ids = (
            queries[name].take(query_idx) for name in ("number", "id")
        )
        yield pa.record_batch(
            {
                "number": query_keys,
                "query_id": query_ids,
                "vec_id": row_ids,
                "score": -neg_scores,
            }
        )
