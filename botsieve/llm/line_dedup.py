"""Line deduplication using a partition-based edit distance join (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Each line is indexed by its length and each of its ``max_edits + 1`` segments. Within ``max_edits`` edits, at least one
segment stays intact and near its original offset, so probing a few substrings finds every similar line of equal or
shorter length. Candidates are verified by edit distance within each index bucket; pairs are never materialized.

Exact duplicates are removed before the join. Buckets that are still oversized are not compared directly: the text
their lines share is stripped and the join is rerun on the remainder, which finds the same pairs in smaller buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.edit_distance import MAX_EDITS, PackedTexts
from botsieve.llm.frames import Workspace, document_key, pack_row, unpack_row
from botsieve.llm.text import WORD_PATTERN
from botsieve.llm.workers import ship_library, rebatch_by_key
from botsieve.operators.joins import LookupTable

PAIR_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class LineMatchConfig:
    """Match thresholds: one edit per ``chars_per_edit`` code points of the shorter line, capped at ``max_edits``.

    Short lines therefore match only exact duplicates. Index buckets with more than ``bucket_size`` lines are split
    further. This setting affects performance only, never the result.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edits <= MAX_EDITS
            and self.chars_per_edit > 0
            and self.bucket_size > 1
        ):
            raise ValueError(
                f"need 0 <= max_edits <= {MAX_EDITS}, chars_per_edit > 0 and bucket_size > 1"
            )

    def probes(self) -> list[tuple[int, int, int]]:
        """Return all (length difference, segment, shift) probes. Only (0, n, 0) refers to a line's own segment.

        Some intact segment n has at most n edits before it and ``max_edits - n`` after it, which bounds the shift.
        """
        max_edits = self.max_edits
        return [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]


def dedup_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and add ``n_lines`` and ``n_removed`` columns.

    Lines are split on line feeds and ordered by document id (nulls last), then by line number. The earlier line may
    be in the same document and may itself be removed. Blank lines are always kept.

    Every input row is returned. Null text stays null and has zero lines; text with all lines removed becomes empty.
    Rows with the same id and text count as one document and get the same result. Other columns pass through unless
    an output column has the same name. Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    packed = pack_row(docs, document=document_key(id_col, text_col))
    lines = F.split(F.col("row")[text_col], "\n")
    with Workspace(docs.sparkSession, "lines") as workspace:
        first_occurrences = workspace.store(
            packed.select("document", F.posexplode(lines).alias("line_no", "line"))
            .filter(F.col("line").rlike(WORD_PATTERN))
            .groupBy("line")
            .agg(F.min(F.struct("document", "line_no")).alias("place"))
            .withColumn("line_id", F.monotonically_increasing_id())
        )
        near_duplicates = LookupTable(
            _find_duplicate_lines(first_occurrences, matching, workspace), "line_id"
        )
        retained_lines = near_duplicates.join_to(
            first_occurrences.drop("line"), "left_anti"
        ).select("place.*")
        retained_by_doc = LookupTable(
            retained_lines.groupBy("document").agg(
                F.collect_list("line_no").alias("kept")
            ),
            "document",
        )
    rebuilt = retained_by_doc.join_to(packed).select(
        "row", F.inline(F.transform(F.array(lines), _rebuild_text))
    )
    return unpack_row(
        rebuilt,
        {
            text_col: F.col("text"),
            "n_lines": F.col("n_lines"),
            "n_removed": F.col("n_removed"),
        },
    )


def _rebuild_text(lines: Column) -> Column:
    """Rebuild the text from its blank lines and those listed in ``kept``, and return it with the line counts."""
    blank_line_nos = F.array_compact(
        F.transform(
            lines, lambda line, line_no: F.when(~line.rlike(WORD_PATTERN), line_no)
        )
    )
    retained_line_nos = F.sort_array(
        F.concat(F.coalesce("kept", F.array()), blank_line_nos)
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(items), F.lit(0)).cast("long")
        for items in (lines, retained_line_nos)
    )
    return F.struct(
        text.alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_retained).alias("n_removed"),
    )


def _find_duplicate_lines(
    lines: DataFrame, matching: LineMatchConfig, workspace: Workspace
) -> DataFrame:
    """Given distinct lines, return the ``line_id`` of each one that matches a line with an earlier ``place``.

    An entry is a line within a ``scope``, the oversized bucket it came from. ``core`` is the text remaining after
    shared parts are stripped, and ``indexed`` is false if it reached that bucket only by probing for shorter lines.
    """
    entries = lines.filter(F.length("line") >= matching.chars_per_edit).selectExpr(
        "*", "line_id AS entry", "0L AS scope", "line AS core", "true AS indexed"
    )
    verify = partial(_verify_buckets, matching=matching)
    duplicate_dfs = []
    while True:
        candidates = workspace.store(
            _find_bucket_candidates(entries, matching, workspace)
        )
        buckets = (
            candidates.filter("NOT crowded")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "place")
        )
        duplicate_dfs.append(
            buckets.select("bucket", "line_id", "line", "indexed").mapInArrow(
                verify, "line_id LONG"
            )
        )
        oversized_buckets = candidates.filter("crowded")
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs).distinct()
        entries = workspace.store(_strip_common_affixes(oversized_buckets))


def _find_bucket_candidates(
    entries: DataFrame, matching: LineMatchConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per entry for each bucket it shares with another. Most lines share none and are pruned here."""
    probes = _generate_probes(entries, matching)
    bucket_stats = probes.groupBy("bucket").agg(
        F.count("*").alias("members"), F.max("indexed").alias("any_indexed")
    )
    shared_buckets = LookupTable(
        workspace.store(
            bucket_stats.filter("members > 1 AND any_indexed").drop("any_indexed")
        ),
        "bucket",
    )
    if shared_buckets.is_small:
        candidates = shared_buckets.join_to(probes, "inner")
    else:
        # Shuffle the probes without their text, then join it back for the few hits. Storing the hits in between
        # frees the first shuffle's disk space before the second shuffle starts.
        hits = shared_buckets.join_to(
            probes.select("entry", "bucket", "start", "size", "indexed"), "inner"
        )
        candidates = LookupTable(workspace.store(hits), "entry").join_to(
            entries.drop("indexed"), "inner"
        )
    # Lines in an empty segment's bucket differ by only a few characters, and there is nothing left to strip.
    is_oversized = f"members > {matching.bucket_size} AND size > 0"
    remainder = "concat(left(core, start), substring(core, start + size + 1))"
    return candidates.selectExpr(
        "bucket",
        "line_id",
        "place",
        "line",
        "indexed",
        f"{is_oversized} AS crowded",
        f"if({is_oversized}, {remainder}, NULL) AS core",
    )


def _generate_probes(entries: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return one row per substring that an entry indexes or probes, with its ``start``, ``size`` and ``bucket``."""
    n_segments = matching.max_edits + 1
    probe_structs = ", ".join(f"struct{probe}" for probe in matching.probes())
    return (
        entries.withColumn("length", F.length("core"))
        .selectExpr(
            "*", f"inline(array({probe_structs})) AS (shorter_by, segment, shift)"
        )
        .withColumn("length", F.expr("length - shorter_by"))
        .withColumns(
            {
                "start": F.expr(f"int(segment * length div {n_segments}) + shift"),
                "size": F.expr(
                    f"int((segment + 1) * length div {n_segments} - segment * length div {n_segments})"
                ),
                "indexed": F.expr("indexed AND shorter_by = 0 AND shift = 0"),
            }
        )
        .filter("length >= 0 AND start >= 0")
        .withColumn(
            "bucket",
            F.expr(
                "xxhash64(scope, length, segment, substring(core, start + 1, size))"
            ),
        )
    )


def _strip_common_affixes(oversized_buckets: DataFrame) -> DataFrame:
    """Build the next entries by stripping each bucket's common prefix and suffix, which preserves edit distances."""
    reversed_core = F.reverse("core")
    affix_lengths = oversized_buckets.groupBy("bucket").agg(
        _common_prefix_length(F.min("core"), F.max("core")).alias("head"),
        _common_prefix_length(F.min(reversed_core), F.max(reversed_core)).alias("tail"),
        F.min(F.length("core")).alias("shortest"),
    )
    stripped_core = (
        "substring(core, head + 1, length(core) - least(head + tail, shortest)) AS core"
    )
    return (
        LookupTable(affix_lengths, "bucket")
        .join_to(oversized_buckets)
        .groupBy(
            "line_id", "place", "line", F.expr("bucket AS scope"), F.expr(stripped_core)
        )
        .agg(F.max("indexed").alias("indexed"))
        .withColumn("entry", F.monotonically_increasing_id())
    )


def _common_prefix_length(min_text: Column, max_text: Column) -> Column:
    """Return the length of the prefix shared by two strings, and thus by every string that sorts between them."""
    char_matches = F.zip_with(
        F.split(min_text, ""),
        F.split(max_text, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return F.least(
        F.array_position(F.array_append(char_matches, False), False) - 1,
        F.length(min_text),
    ).cast("int")


def _verify_buckets(
    batches: Iterable[pa.RecordBatch], matching: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ids of lines matching an earlier line in their bucket. Input must be sorted by ``bucket`` and ``place``."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, line_ids, indexed = (
            batch[name].to_numpy() for name in ("bucket", "line_id", "indexed")
        )
        texts = PackedTexts(batch["line"].to_pylist())
        bucket_starts = np.searchsorted(buckets, buckets)
        is_duplicate = np.zeros(len(batch), bool)
        # Compare each line with earlier ones at increasing lag until it matches or reaches the start of its bucket.
        active, lag = np.arange(len(batch)), 0
        while len(active := active[~is_duplicate[active]]):
            candidates, n_pairs, max_lag = [], 0, 2 * lag + 1
            while len(active) and lag < max_lag and n_pairs < PAIR_BATCH_SIZE:
                lag += 1
                active = active[active - lag >= bucket_starts[active]]
                right = active[
                    texts.may_be_within(active - lag, active, matching.max_edits)
                ]
                right = right[
                    (indexed[right] | indexed[right - lag])
                    & (line_ids[right] != line_ids[right - lag])
                ]
                candidates.append([right - lag, right])
                n_pairs += len(right)
            pairs = np.hstack(candidates)
            allowed_edits = np.minimum(
                texts.lengths[pairs].min(axis=0) // matching.chars_per_edit,
                matching.max_edits,
            )
            is_duplicate[
                pairs[1, texts.distances(*pairs, matching.max_edits) <= allowed_edits]
            ] = True
        yield pa.record_batch({"line_id": np.unique(line_ids[is_duplicate])})
