"""Input tables and operator settings shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.folders import Folder
from botsieve.llm.frames import with_running_total
from botsieve.llm.vocabulary import Vocabulary
from botsieve.sources.tables import table_path

# Approximate minimum size of a Spark input split.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 40
RANK_FILE = "byte_bpe_50k.tiktoken"

# Site rules as (host, path, verdict). These take precedence over the blocklist patterns below.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SITE_PRIORITY = 1
# Keywords that identify advertising, adult, gambling and spam hosts, and paths with no prose content.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
BLOCKED_PATHS = (
    "/cgi-bin/",
    "/wp-admin/",
    "*/cart^",
    "*/checkout^",
    "*/login^",
    "*.exe^",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Small tables are repartitioned to use every core, since text processing is expensive."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if Folder(spark, path).size_bytes() < num_cores * MIN_SPLIT_BYTES
        else df
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` weights round-robin to the distinct sources, sorted by code point with nulls last."""
    ranked_df = with_running_total(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weight = F.get(
        F.lit(list(WEIGHT_CYCLE)), (F.col("rank") % len(WEIGHT_CYCLE)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Combine the site rules and blocklist patterns into a single DataFrame of URL rules."""
    rules = [
        *((*rule, SITE_PRIORITY) for rule in SITE_RULES),
        *((f"*^{word}^*", "", "block", 0) for word in BLOCKED_HOST_WORDS),
        *(("*", path, "block", 0) for path in BLOCKED_PATHS),
    ]
    structs = (F.struct(*map(F.lit, rule)) for rule in rules)
    return spark.tvf.inline(F.array(*structs)).toDF(
        "host", "path", "verdict", "priority"
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
