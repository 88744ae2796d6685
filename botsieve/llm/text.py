"""Column expressions for text processing, using only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is only the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def joined(*parts: Column) -> Column:
    """Concatenate ``parts``, separated by single spaces."""
    return F.concat_ws(" ", *parts)


def shingles(
    items: Column, length: int, combine: Callable[..., Column] = joined
) -> Column:
    """Apply ``combine`` to each n-gram of ``length`` consecutive items. Shorter inputs give an empty array."""

    def build_ngrams(arr: Column) -> Column:
        first_items = F.slice(arr, 1, F.greatest(F.size(arr) - (length - 1), F.lit(0)))
        return F.transform(
            first_items,
            lambda first, i: combine(
                first, *(arr[i + offset] for offset in range(1, length))
            ),
        )

    return let(items, build_ngrams)
