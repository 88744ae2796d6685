"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.sources.tables import table_path
from tests.support import arrow_table, create_df, physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "document",
    "bucket",
    "draw",
    "count",
    "salt",
    "splits",
    "token",
    "line",
    "first",
    "a.b",
)

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "é", "ñ")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80, words_per_line: int = 20) -> str:
    """Generate clean text that shares no lines with text from any other seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=3)) if i % 5 else "the" for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "no break space \x1c\x85 ÉCOLE İ 😀😀 漢字 \x00 nul",
    "a line\r\na line\r\n\na line\n \n ",
    "la " * 30_000,
    "x" * 50_000,
    generate_text(1, 20_000),
]


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    sources = ("web", "books", None, "web")
    return [
        (doc_id, text, None, sources[doc_id % 4], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]


def create_texts_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: pa.Table) -> None:
    assert all(set(result[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()
