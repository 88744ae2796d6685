"""Test secret scanning. All keys and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.llm.queries import secret_findings
from botsieve.llm.secret_scan import (
    SecretRules,
    find_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc3NhF6sJg"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "api_KEY",
    "toKen",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "B7C8D9",
    "0a1b2c3d4e5f6a7b",
    "😀",
]


def find_known_secret_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(st.text("abcdef", max_size=80), st.integers(1, 20))
def test_incremental_entropy_matches_brute_force(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_known_patterns_are_always_reported(text):
    assert [
        span for span in find_secrets(text) if span.kind != "entropy"
    ] == find_known_secret_spans(text)


def test_reports_only_high_entropy_span_of_candidate():
    assert find_secrets(f"😀 {RANDOM_KEY}.") == [("entropy", 2, 30)]
    ((_, start, end),) = find_secrets("z" * 100 + RANDOM_KEY + "z" * 100)
    assert 90 < start <= 100 and 128 <= end < 138
    assert find_secrets(f"token={RANDOM_KEY}") == [("assign", 0, 34)]


@pytest.mark.parametrize(
    "alphabet", ["0123456789ABCDEF", string.ascii_letters + string.digits + "+/"]
)
def test_detects_random_keys(alphabet):
    rng = random.Random(9)
    assert (
        sum(
            bool(find_secrets("".join(rng.choices(alphabet, k=40)))) for _ in range(500)
        )
        >= 498
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/wiki/Quartz_Sphinx-Judge-My-Vow/2024",
        "31415926535897932384626433832795028841",
        string.ascii_letters + string.digits,
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert find_secrets(harmless, SecretRules(shapes=(), allow_list=()))
    assert not find_secrets(harmless, SecretRules(shapes=()))


def test_secret_findings_reports_known_patterns_and_ignores_prose(spark, any_corpus):
    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized_spans,
        )

    expected = [
        build_expected_row(doc_id, find_known_secret_spans(text or ""))
        for doc_id, text in read_texts(any_corpus).items()
    ]
    assert_same_rows(secret_findings(spark, any_corpus), expected)


def test_scans_full_text_and_preserves_rows(spark):
    long_text = generate_text(1, 50_000) + " "
    result = scan_secrets(
        with_conflicting_columns(
            create_texts_df(spark, 2 * [(None, long_text + RANDOM_KEY)])
        )
    ).toArrow()
    assert_columns_preserved(result)
    assert result["spans"].to_pylist() == 2 * [
        [{"kind": "entropy", "start": len(long_text), "end": len(long_text) + 28}]
    ]
