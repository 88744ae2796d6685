"""Convert raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the directory of input tables. All but the last preserve
their input columns, including any extra ones. Every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.llm import recipe
from botsieve.llm.bpe import encode_texts
from botsieve.llm.frames import pack_row, unpack_row
from botsieve.llm.line_dedup import dedup_lines
from botsieve.llm.mixing import mix_sources
from botsieve.llm.quality import drop_low_quality
from botsieve.llm.simhash import drop_near_duplicates
from botsieve.llm.text import WORD_PATTERN, word_count
from botsieve.session import (
    build_session,
    default_settings,
    get_local_settings,
    create_scratch_dir,
)
from botsieve.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. Drop documents that lose all their words."""
    deduped = dedup_lines(pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    filtered = deduped.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(
        filtered, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A document is dropped, kept, or emitted twice with its ID."""
    n_words = word_count(F.col("text"))
    return mix_sources(
        docs,
        recipe.assign_source_weights(docs),
        n_words,
        recipe.BUDGET_RATIO,
        recipe.MAX_EPOCHS,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``."""
    encoded = encode_texts(docs, recipe.load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each stage's output is written as Parquet and read back.

    Outputs go to ``work_dir/<stage>`` if given, otherwise to shared scratch space for the application's lifetime.
    Each stage directory is committed atomically, so an interrupted run resumes after its last completed stage.
    """
    output_dir = Folder(spark, work_dir or create_scratch_dir(spark, "pipeline"))
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    if work_dir:
        _claim_work_dir(output_dir, Folder(spark, table_path(sf_dir, "documents")))
    for name, transform in STAGES:
        stage_dir = output_dir.child(name)
        if not stage_dir.exists():
            with output_dir.publishing(name) as temp_dir:
                transform(spark, docs, sf_dir).write.parquet(temp_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _claim_work_dir(work_dir: Folder, input_table: Folder) -> None:
    """Record the input's path and size in the work directory, and raise if it was created for a different input."""
    fingerprint = f"{input_table.path}, {input_table.size_bytes()} bytes"
    if not work_dir.child("input").exists():
        with work_dir.publishing("input") as temp_dir:
            temp_dir.write_file("origin.txt", fingerprint.encode())
    if (
        stored_fingerprint := work_dir.read_file("input/origin.txt").decode()
    ) != fingerprint:
        raise ValueError(
            f"{work_dir.path} holds results for {stored_fingerprint}; take a new folder for {fingerprint}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="where each stage's result is kept; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with default_settings(spark, get_local_settings(spark)):
        run(spark, args.data_dir, args.work_dir)
    for name, _ in STAGES:
        path = f"{args.work_dir}/{name}"
        print(f"{spark.read.parquet(path).count():>15,} rows in {path}")


if __name__ == "__main__":
    main()
