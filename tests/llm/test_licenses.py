"""Test license scanning against brute-force containment scores for every template and document."""

import re

import pytest

from botsieve.llm.licenses import (
    LICENSE_NOTICES,
    BandingConfig,
    build_default_templates,
    scan_licenses,
)
from botsieve.llm.queries import license_notices
from tests.llm.support import (
    assert_no_python_udfs,
    generate_text,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

TEMPLATES_SCHEMA = "license STRING, text STRING"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def brute_force_license_matches(docs, notices=LICENSE_NOTICES):
    shingles_by_license = {
        name: [get_shingles(text) for text in texts] for name, texts in notices.items()
    }
    for doc_id, text in set(docs):
        doc_shingles = get_shingles(text)
        max_containment = {
            name: max(
                len(shingles & doc_shingles) / len(shingles) for shingles in variants
            )
            for name, variants in shingles_by_license.items()
        }
        yield from (
            (doc_id, name, containment)
            for name, containment in max_containment.items()
            if containment >= 0.8
        )


def test_license_notices_matches_brute_force(spark, any_corpus):
    assert_same_rows(
        license_notices(spark, any_corpus),
        brute_force_license_matches(read_texts(any_corpus).items()),
    )


def test_each_notice_matches_only_its_license_at_any_offset(spark, no_broadcast):
    cases = [
        (name, text, offset)
        for name, texts in LICENSE_NOTICES.items()
        for text in texts
        for offset in range(8)
    ]
    docs = [
        (
            n,
            f"{generate_text(n, offset)} {text.upper().replace(' ', chr(10), 1)} {generate_text(n, n % 3)}",
        )
        for n, (_, text, offset) in enumerate(cases)
    ]
    docs += [
        docs[0],
        (None, f"{generate_text(0, 30_000)} All rights reserved"),
        (-1, None),
    ]
    matches_df = scan_licenses(
        with_conflicting_columns(create_texts_df(spark, docs)),
        build_default_templates(spark),
    )
    assert_no_python_udfs(matches_df)
    assert_same_rows(
        matches_df,
        [(n, name, 1.0) for n, (name, *_) in enumerate(cases)]
        + [(None, "Proprietary", 1.0)],
    )


def test_two_row_bands_match_edited_passages(spark):
    license_text = generate_text(7, 200)
    edited_texts = [
        " ".join(
            word if i % interval else "edit"
            for i, word in enumerate(license_text.split())
        )
        for interval in (5, 20, 50)
    ]
    docs = [
        (n, f"{generate_text(n, 33)} {text}") for n, text in enumerate(edited_texts)
    ]
    templates_df = create_df(
        spark,
        [("made-up", license_text), ("blank", None), ("short", "two words")],
        TEMPLATES_SCHEMA,
    )
    expected = list(brute_force_license_matches(docs, {"made-up": [license_text]}))
    assert {doc_id for doc_id, *_ in expected} == {1, 2}
    assert_same_rows(
        scan_licenses(
            create_texts_df(spark, docs),
            templates_df,
            banding=BandingConfig(16, 8, rows=2),
        ),
        expected,
    )


def test_empty_templates_return_no_matches(spark):
    assert scan_licenses(
        create_texts_df(spark, [(1, "All rights reserved")]),
        create_df(spark, [], TEMPLATES_SCHEMA),
    ).isEmpty()


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_band_count_is_minimal_for_miss_probability(rows):
    num_bands = BandingConfig(
        window=8, stride=4, rows=rows, miss_probability=1e-3
    ).bands_for(shared_run=100)
    assert (
        (1 - (5 / 8) ** rows) ** num_bands
        <= 1e-3
        < (1 - (5 / 8) ** rows) ** (num_bands - 1)
    )
