"""Test that operators returning input rows preserve passthrough columns of any type, including under column pruning."""

import pytest
from pyspark.sql import functions as F

from botsieve.llm import recipe
from botsieve.llm.bpe import encode_texts
from botsieve.llm.line_dedup import dedup_lines
from botsieve.llm.mixing import mix_sources
from botsieve.llm.quality import drop_low_quality, judge_quality
from botsieve.llm.secret_scan import scan_secrets
from botsieve.llm.sharding import shuffle_into_shards
from botsieve.llm.simhash import drop_near_duplicates
from botsieve.llm.urls import judge_urls
from botsieve.session import stage_as_parquet
from tests.llm.support import generate_text, create_texts_df
from tests.support import to_multiset

OPERATORS = {
    "judge_quality": judge_quality,
    "drop_low_quality": drop_low_quality,
    "dedup_lines": dedup_lines,
    "drop_near_duplicates": drop_near_duplicates,
    "mix_sources": lambda docs: mix_sources(
        docs, recipe.assign_source_weights(docs), F.length("text")
    ),
    "encode_texts": lambda docs: encode_texts(docs, recipe.load_vocabulary()),
    "scan_secrets": scan_secrets,
    "shuffle_into_shards": lambda docs: shuffle_into_shards(docs, 2),
    "judge_urls": lambda docs: judge_urls(
        docs, recipe.build_url_rules(docs.sparkSession), url_col="source"
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    texts_df = create_texts_df(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (2, generate_text(2)),
            (None, generate_text(3)),
        ],
    )
    return stage_as_parquet(
        texts_df.selectExpr(
            "*",
            "'web' AS source",
            "timestamp_micros(doc_id) AS `seen at`",
            "map('n', doc_id) AS tags",
            "array(named_struct('n', doc_id, 'twice', 2 * doc_id)) AS parts",
            "parse_json(string(doc_id)) AS extra",
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_column_values(docs, name):
    result_df = OPERATORS[name](docs)
    exprs = [
        "doc_id",
        "hex(source)",
        "unix_micros(`seen at`)",
        "tags['n']",
        "parts[0].twice",
        "to_json(extra)",
    ]
    for projection in (exprs, exprs[:2], exprs[1:], exprs[2:5]):
        assert set(to_multiset(result_df.selectExpr(*projection))) == set(
            to_multiset(docs.selectExpr(*projection))
        )
