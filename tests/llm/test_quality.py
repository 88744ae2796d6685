"""Test quality rules on synthetic texts that each violate one rule."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from botsieve.llm.quality import Threshold, drop_low_quality, judge_quality
from tests.llm.support import (
    assert_no_python_udfs,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

FAILING_TEXT_BY_RULE = {
    "n_words": generate_text(1, 49),
    "mean_word_length": f"{generate_text(2)} {'x' * 900}",
    "symbol_ratio": generate_text(3).replace(".", "###"),
    "stop_word_ratio": generate_text(4).replace("the", "thy"),
    "repeat_word_ratio": f"{generate_text(5, 50, 50)} {generate_text(5, 50, 50)}",
    "dup_line_ratio": generate_text(6, 400, 400) + "\nHome" * 4,
    "bullet_line_ratio": "- " + generate_text(7).replace("\n", "\n• "),
    "ellipsis_line_ratio": generate_text(8).replace(".", "... "),
}


def test_each_rule_rejects_failing_text_and_accepts_clean_text(spark):
    docs = list(enumerate([*FAILING_TEXT_BY_RULE.values(), generate_text(9, 50)]))
    results = judge_quality(create_texts_df(spark, docs)).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in results] == [
        ([rule], False) for rule in FAILING_TEXT_BY_RULE
    ] + [([], True)]


def test_words_in_repeated_trigrams_are_counted_once(spark):
    rng = random.Random(6)
    word_lists = [rng.choices("abc", k=length % 25) for length in range(300)]

    def count_repeated_words(words):
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    quality_df = judge_quality(
        create_texts_df(
            spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
        )
    )
    assert_same_rows(
        quality_df.select("doc_id", "n_repeat_words"),
        [(n, count_repeated_words(words)) for n, words in enumerate(word_lists)],
    )


def test_filter_tokenizes_once_and_preserves_columns(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
    ]
    docs_df = (
        with_conflicting_columns(create_texts_df(spark, rows))
        .withColumn("kept", F.lit("mine"))
        .checkpoint()
    )
    filtered_df = drop_low_quality(docs_df)
    assert_no_python_udfs(filtered_df)
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count(r"\S+, 0)") == 1
    )
    assert_columns_preserved(filtered_df.toArrow())
    assert_same_rows(
        filtered_df.select("doc_id", "kept"), [(1, "mine"), (1, "mine"), (None, "mine")]
    )


def test_supports_custom_thresholds(spark):
    docs_df = create_texts_df(spark, [(1, "a"), (2, "a b"), (3, "a b c")])
    assert_same_rows(
        drop_low_quality(docs_df, [Threshold("n_words", 2, 2)]), [(2, "a b")]
    )
    assert drop_low_quality(docs_df, []).count() == 3
    with pytest.raises(ValueError, match="unknown metrics"):
        judge_quality(docs_df, [Threshold("beauty", low=1)])
