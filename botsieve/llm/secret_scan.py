"""Secret scanning using known credential patterns and high-entropy string detection.

Entropy candidates are long runs of a single character class. Shannon entropy is computed over a sliding window and
updated incrementally from the character counts. Candidates that match the allow-list are skipped.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import column
from botsieve.llm.text import null_to_empty
from botsieve.llm.workers import ship_library

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
ENTROPY_KIND = "entropy"


class Span(NamedTuple):
    """The kind and location of a finding. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. A match counts only if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A character set with its sliding window size and entropy threshold, in bits per character."""

    characters: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Hexadecimal and Base64 (standard and URL-safe). Random windows average 3.6 and 4.2 bits respectively.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 32, 3.0),
    CharacterClass("A-Za-z0-9+/_-", 24, 4.0),
)

# Common false positives: numbers, words and word-based paths, UUIDs, sequential characters, and placeholders.
ALLOW_LIST = (
    r"\A[0-9_-]+\Z",
    r"\A(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z0-9])(?:[0-9]++|[A-Z]++|[A-Z]?[a-z])(?![A-Za-z0-9])|[/_+-])++\Z",
    r"\A[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\Z",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|redacted",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Candidates containing an ``allow_list`` match skip the entropy check."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def scan_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column by running ``find_secrets`` on each row's full text. No shuffle is required.

    Null or empty text has no spans. Duplicate rows and input columns are preserved, but an existing ``spans`` column
    is overwritten.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf(SPANS_TYPE)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), rules) for text in texts], SPANS_ARROW_TYPE
        )

    return docs.withColumn(
        "spans", find_secrets_udf(F.make_valid_utf8(null_to_empty(column(text_col))))
    )


def find_secrets(text: str, rules: SecretRules = SecretRules()) -> list[Span]:
    """Return the secret spans in ``text``, sorted by start offset and then by pattern order.

    The allow-list never suppresses a pattern match. Overlapping or adjacent high-entropy windows are merged into one
    ``entropy`` span, which is dropped if a single pattern match covers it.
    """
    pattern_spans = [
        Span(rule.kind, *match.span())
        for rule in rules.shapes
        for match in re.finditer(rule.pattern, text)
        if len(match[rule.group]) >= rule.min_length
    ]
    spans, max_end = [], 0
    for span in sorted(
        [*pattern_spans, *_find_high_entropy_spans(text, rules)],
        key=lambda span: span.start,
    ):
        if span.kind != ENTROPY_KIND or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in constant time per step.

    Entropy is log2(window_size) - sum(n * log2(n)) / window_size over the character counts n. Each step updates only
    two counts.
    """
    deltas = _n_log_n_deltas(window_size)
    counts: Counter[str] = Counter()
    total = 0.0
    for i, char_in in enumerate(candidate):
        if i >= window_size:
            char_out = candidate[i - window_size]
            counts[char_out] -= 1
            total -= deltas[counts[char_out]]
        total += deltas[counts[char_in]]
        counts[char_in] += 1
        if i >= window_size - 1:
            # Round so that floating-point drift in the running sum cannot flip a result exactly on the threshold.
            yield round(math.log2(window_size) - total / window_size, 9)


def _find_high_entropy_spans(text: str, rules: SecretRules) -> list[Span]:
    spans: list[Span] = []
    for char_class in rules.classes:
        for match in re.finditer(
            f"[{char_class.characters}]{{{char_class.window},}}", text
        ):
            if not any(re.search(pattern, match[0]) for pattern in rules.allow_list):
                entropies = enumerate(
                    window_entropies(match[0], char_class.window), match.start()
                )
                starts = (
                    start
                    for start, entropy in entropies
                    if entropy >= char_class.min_entropy
                )
                spans += _merge_spans(
                    Span(ENTROPY_KIND, start, start + char_class.window)
                    for start in starts
                )
    return _merge_spans(sorted(spans))


def _merge_spans(sorted_spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted_spans:
        if merged and span.start <= merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


@cache
def _n_log_n_deltas(limit: int) -> list[float]:
    return [(n + 1) * math.log2(n + 1) - n * math.log2(max(n, 1)) for n in range(limit)]
