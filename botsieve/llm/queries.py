"""Queries that run each corpus operator on a full table and summarize its output for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import recipe
from botsieve.llm.bpe import encode_texts
from botsieve.llm.licenses import build_default_templates, scan_licenses
from botsieve.llm.line_dedup import dedup_lines
from botsieve.llm.mixing import plan_mix
from botsieve.llm.quality import judge_quality
from botsieve.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from botsieve.llm.sharding import write_shards
from botsieve.llm.simhash import find_near_duplicates
from botsieve.llm.text import null_to_empty, word_count
from botsieve.llm.top_k import quantize, top_k_search
from botsieve.llm.urls import judge_urls
from botsieve.session import create_scratch_dir, stage_as_parquet

RECORD_HEADER_BYTES = 16


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product of the quantized vectors."""
    embeddings = recipe.read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), recipe.VECTOR_SCALE).alias("embedding")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        recipe.NUM_NEIGHBOURS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix, including repeats."""
    sizes_df = stage_as_parquet(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    plan_df = plan_mix(
        sizes_df,
        recipe.assign_source_weights(sizes_df),
        F.col("size"),
        recipe.BUDGET_RATIO,
        recipe.MAX_EPOCHS,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licenses each document names or quotes. Documents with no match are omitted."""
    return scan_licenses(
        _read_documents(spark, data_dir), build_default_templates(spark)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents, keeping the first occurrence."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats and quality result. ``base_failed`` flags too short or repetitive text."""
    return judge_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, recipe.load_vocabulary(tokenizer_dir), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and return a manifest of the written rows."""
    path = f"{work_dir or create_scratch_dir(spark, 'corpus')}/shards"
    sharded_df = write_shards(_read_documents(spark, data_dir), path, recipe.NUM_SHARDS)
    text_bytes = null_to_empty(F.col("text")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        # Adding a shard reassigns all rows, so a row's shard after resharding is unknown.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the site ``rule`` or blocklist ``pattern`` that determined it."""
    pages = recipe.read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, recipe.build_url_rules(spark)).selectExpr(
        "page_id",
        "host",
        "path",
        f"if(priority = {recipe.SITE_PRIORITY}, rule, NULL) AS rule",
        "verdict",
        f"if(priority = {recipe.SITE_PRIORITY}, NULL, rule) AS pattern",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of pattern matches. Secret values are omitted."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.read_corpus_table(spark, data_dir, "documents")
