"""File-level data quality checks for logs. No check requires collecting a whole file in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.records import strip_framing
from botsieve.functions.times import floor_to
from botsieve.operators.joins import LookupTable
from botsieve.operators.parsing import with_json_fields
from botsieve.session import materialize

# Maximum number of lines of a file that are sorted in one window partition.
CHUNK_LINES = 20_000


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's line and valid request counts, event time range, and whether both brackets are present."""
    return (
        with_json_fields(lines, strip_framing("line_text"))
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min_by(startswith(line_text, '['), line_no) AS opened"),
            F.expr("max_by(endswith(line_text, ']'), line_no) AS closed"),
            F.expr("count_if(reason IS NULL) AS requests"),
            F.expr("min(event_time) FILTER (WHERE reason IS NULL) AS first_time"),
            F.expr("max(event_time) FILTER (WHERE reason IS NULL) AS last_time"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a file that landed earlier. Empty logs are excluded.

    An order-independent checksum prunes most files without shuffling their lines. The remaining lines are ranked
    per chunk, because line numbers can have gaps, and aggregated into a 128-bit file fingerprint of rank and text.
    """
    chunked_lines = lines.withColumn("chunk", floor_to("line_no", CHUNK_LINES))
    ranked_lines = (
        LookupTable(_find_candidate_chunks(chunked_lines), "file_name", "chunk")
        .join_to(chunked_lines, "inner")
        .selectExpr("*", "unhex(sha2(line_text, 256)) AS digest")
        .selectExpr(
            "*",
            "lines_before + row_number() OVER (PARTITION BY file_name, chunk ORDER BY line_no) AS rank",
        )
    )
    files = materialize(
        ranked_lines.groupBy("file_name").agg(
            F.expr("min(landed_at) AS landed_at"),
            F.expr("count(*) AS line_count"),
            F.expr("bit_xor(xxhash64('high', rank, digest)) AS high_bits"),
            F.expr("bit_xor(xxhash64('low', rank, digest)) AS low_bits"),
        )
    )
    dedup_keys = ("line_count", "high_bits", "low_bits")
    originals = files.groupBy(*dedup_keys).agg(
        F.expr("min(struct(landed_at, file_name)).file_name AS original_name")
    )
    return (
        LookupTable(originals, *dedup_keys)
        .join_to(files)
        .filter("file_name != original_name")
        .select("file_name", "original_name", "line_count")
    )


def _find_candidate_chunks(chunked_lines: DataFrame) -> DataFrame:
    """Return the chunks, with their line offsets, of files whose line count and checksum match another file's."""
    chunks = materialize(
        chunked_lines.groupBy("file_name", "chunk")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("bit_xor(xxhash64(line_text)) AS checksum"),
            F.expr("bool_and(line_text = '[]') AS is_empty_log"),
        )
        .selectExpr(
            "file_name",
            "chunk",
            "is_empty_log",
            "sum(lines) OVER (PARTITION BY file_name ORDER BY chunk) - lines AS lines_before",
            "sum(lines) OVER (PARTITION BY file_name) AS file_lines",
            "bit_xor(checksum) OVER (PARTITION BY file_name) AS file_checksum",
        )
        .filter("file_lines > 1 OR NOT is_empty_log")
    )
    shared_checksums = (
        chunks.filter("lines_before = 0")
        .groupBy("file_lines", "file_checksum")
        .count()
        .filter("count > 1")
    )
    candidates = LookupTable(shared_checksums, "file_lines", "file_checksum").join_to(
        chunks, "left_semi"
    )
    return candidates.select("file_name", "chunk", "lines_before")
