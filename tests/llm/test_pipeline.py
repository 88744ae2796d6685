"""Test the corpus pipeline on synthetic documents that exercise every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from botsieve.llm.bpe import decode_batch
from botsieve.llm.recipe import load_vocabulary
from botsieve.session import stage_as_parquet
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, failing_write, create_df

FOOTER = "Subscribe to the newsletter for more of the same."


def test_applies_every_stage_and_retains_clean_documents(spark):
    clean_texts = [generate_text(seed) for seed in range(12)]
    dirty_texts = [
        f"{generate_text(20)}\n{FOOTER}",
        f"{generate_text(21)}\n{FOOTER.replace('.', '!')}",
        clean_texts[0],
        clean_texts[1].replace("\n", " "),
        generate_text(22).replace(" ", " | "),
        None,
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, make_document_rows(clean_texts + dirty_texts), DOCUMENTS_SCHEMA
        )
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_as_parquet(run_stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.toArrow().sort_by("doc_id"))
    filtered, line_deduped, near_deduped, mixed, encoded = stage_outputs

    assert filtered["text"].to_pylist() == clean_texts + dirty_texts[:4]
    assert line_deduped["text"].to_pylist() == [
        *clean_texts,
        dirty_texts[0],
        generate_text(21),
        dirty_texts[3],
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped.to_pylist())
    assert near_deduped["doc_id"].to_pylist() == list(range(14))
    assert (
        max(Counter(mixed["doc_id"].to_pylist()).values()) == 2
        and abs(len(mixed) - 1.5 * 14) <= 2
    )
    decoded = decode_batch(
        encoded["token_ids"].combine_chunks(), load_vocabulary()
    ).cast("string")
    assert_same_rows(
        encoded.select(["doc_id"]).append_column("text", decoded),
        mixed.select(["doc_id", "text"]),
    )
    assert_columns_preserved(encoded)


def test_each_stage_handles_edge_case_rows_independently(spark):
    rows = make_document_rows(EDGE_CASE_TEXTS)
    docs_df = create_df(
        spark, [*rows, rows[-1], (None, None, None, None, None)], DOCUMENTS_SCHEMA
    )
    counts = {
        name: len(run_stage(spark, docs_df, "").toArrow())
        for name, run_stage in corpus_pipeline.STAGES
    }
    assert 0 < counts.pop("source_mixing") <= 26
    assert counts == {
        "quality_rules": 2,
        "line_dedup": 13,
        "simhash_near_dedup": 8,
        "bpe_encoding": 13,
    }


def test_empty_input_returns_empty_output(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, capsys
):
    with failing_write("source_mixing"):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    checkpoint_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("[!_]*/*.parquet")
    }
    assert {file.parent.name for file in checkpoint_mtimes} == {
        name for name, _ in corpus_pipeline.STAGES[:3]
    }

    corpus_pipeline.main([odd_corpus, str(tmp_path)])
    assert {
        file: file.stat().st_mtime_ns for file in checkpoint_mtimes
    } == checkpoint_mtimes
    expected = corpus_pipeline.run(spark, odd_corpus).drop("token_ids").toArrow()
    assert_same_rows(
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).drop("token_ids"),
        expected,
    )
    assert (
        f" {len(expected)} rows in {tmp_path}/bpe_encoding" in capsys.readouterr().out
    )


def test_rejects_work_dir_from_different_input(
    spark, odd_corpus, empty_corpus, tmp_path
):
    with failing_write("quality_rules", published=True):
        corpus_pipeline.run(spark, empty_corpus, str(tmp_path))
    with pytest.raises(ValueError, match="take a new folder"):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
