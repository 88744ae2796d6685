"""Document quality filters. Thresholds compile to a single projection of built-in Spark functions, with no shuffle."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.frames import column, pack_row, unpack_row
from botsieve.llm.text import WORD_PATTERN, let, null_to_empty, shingles, words

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]\s"
ELLIPSES = ("...", "…")
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by this are or from have not
    le la les de des du et en un une que qui dans pour par sur est pas au avec
    der die das und den von zu mit ist nicht ein eine auf für sich dem im
    el los las y por con del se es no una para
    """.split())

# Maps each ratio metric to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a count metric or one of the ``RATIOS``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")


THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)


def judge_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``compute_text_stats`` columns, ``failed_rules`` (the out-of-range metrics) and a ``kept`` flag.

    Rows are evaluated independently on their full text, so duplicates get the same result. Null text is treated as
    empty, and a ratio with a zero denominator as 0. Input columns are preserved unless an output has the same name.
    For languages not covered by ``STOP_WORDS``, pass custom stop words or omit the stop word threshold.
    """
    # Expand the struct with a generator so that a downstream filter does not recompute the stats.
    stats_df = pack_row(
        docs, counts=compute_text_stats(column(text_col), stop_words)
    ).select("row", F.inline(F.array("counts")))
    counts = {name: F.col(name) for name in stats_df.columns if name != "row"}
    metrics = counts | {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in RATIOS.items()
    }
    if unknown := {rule.metric for rule in thresholds} - metrics.keys():
        raise ValueError(
            f"unknown metrics {sorted(unknown)}; choose from {sorted(metrics)}"
        )
    violations = [
        F.when(~metrics[rule.metric].between(rule.low, rule.high), rule.metric)
        for rule in thresholds
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return unpack_row(
        stats_df,
        counts | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0},
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their original columns unchanged."""
    return unpack_row(
        judge_quality(
            pack_row(docs, text=column(text_col)), thresholds, stop_words
        ).filter("kept")
    )


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are ignored.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any trigram that occurs more than once.
    """
    text = null_to_empty(text)
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_stats(all_words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(all_words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": let(
                shingles(all_words, REPEAT_NGRAM_SIZE), _count_words_in_repeated_ngrams
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_stats(all_words, lines)
        ),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return F.exists(
        F.lit(list(ELLIPSES)), lambda ellipsis: F.rtrim(line).endswith(ellipsis)
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this O(n log n) even for highly repetitive text."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    indexed_ngrams = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("text"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed_ngrams), find_repeat_starts), count_covered_words)
    )
