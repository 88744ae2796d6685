"""Expressions that parse a single log line or message.

Every parser produces a *record*: a struct with the string fields of ``schemas.LOG_RECORD_SCHEMA`` plus
``unreadable``, the corrupt record column, which is set for malformed JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.web import LETTERS_AND_DIGITS
from botsieve.schemas import LOG_RECORD_SCHEMA, column_names

EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"

# The format the web servers use for nearly all records, restricted to values that neither parser would modify.
PLAIN_VALUE_PATTERN = f'"[{LETTERS_AND_DIGITS}./:?=&#%_~+-]*+"'
PLAIN_RECORD_PATTERN = rf'\A\{{"eventTime": [1-9][0-9]{{0,9}}, "eventType": {PLAIN_VALUE_PATTERN}, "ip": {PLAIN_VALUE_PATTERN}, "url": {PLAIN_VALUE_PATTERN}\}}\z'

# Characters that the positional parser removes from anywhere in the input.
PUNCTUATION = '{}" '

# A timestamp followed by three or more name:value tokens. Possessive quantifiers keep matching linear on any input.
POSITIONAL_RECORD_PATTERN = (
    rf"\A[^,:]*+:{EPOCH_SECONDS_PATTERN}(?:,[^,:]*+:[^,]*+){{3,}}+,*+\z"
)

# Matches any of the four fields with an unquoted numeric value, which Spark's parser would normalize (e.g. -0 to 0).
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
NUMERIC_FIELD_PATTERN = rf'([{{,]\s*+"(?:{"|".join(column_names(LOG_RECORD_SCHEMA))})"\s*+:\s*+)({JSON_NUMBER_PATTERN})(?=\s*+[,}}])'

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def strip_framing(line: str) -> Column:
    """Strip one leading ``[`` and one trailing ``]`` or ``,``. Slicing bytes avoids decoding the line."""
    prefix_len = f"int(startswith({line}, '['))"
    suffix_len = f"int(endswith({line}, ']') OR endswith({line}, ','))"
    return F.expr(
        f"string(substring(binary({line}), 1 + {prefix_len}, octet_length({line}) - {prefix_len} - {suffix_len}))"
    )


def split_plain_record(text: str) -> Column:
    """Split the text on double quotes, or return null if it does not match ``PLAIN_RECORD_PATTERN``."""
    return F.expr(
        f"""if({text} RLIKE r'{PLAIN_RECORD_PATTERN}', split({text}, '"'), NULL)"""
    )


def plain_record(tokens: str) -> Column:
    """Build a record from the output of ``split_plain_record``."""
    return _build_record_struct(
        tokens,
        [f"btrim({tokens}[2], ':, ')", f"{tokens}[5]", f"{tokens}[9]", f"{tokens}[13]"],
    )


def parse_json_record(text: str) -> Column:
    """Parse the leading JSON object into a record. Numbers are quoted first to preserve their original format."""
    return F.from_json(
        F.regexp_replace(text, NUMERIC_FIELD_PATTERN, '$1"$2"'),
        f"{LOG_RECORD_SCHEMA}, unreadable STRING",
        STRICT_JSON_OPTIONS,
    )


def json_rejection_reason(record: str) -> Column:
    """Return the reason a parsed JSON record fails validation, or null if it is a valid request."""
    return F.expr(rf"""CASE
            WHEN {record} IS NULL OR {record}.unreadable IS NOT NULL THEN 'not_json'
            WHEN {record}.eventTime IS NULL OR {record}.eventType IS NULL
                OR {record}.ip IS NULL OR {record}.url IS NULL THEN 'missing_field'
            WHEN {record}.eventTime NOT RLIKE r'\A{EPOCH_SECONDS_PATTERN}\z' THEN 'bad_time'
        END""")


def remove_punctuation(text: str) -> Column:
    """Remove braces, double quotes and spaces. Chained ``replace`` calls are faster than ``translate`` or a regex."""
    for character in PUNCTUATION:
        text = f"replace({text}, '{character}')"
    return F.expr(text)


def split_positional_tokens(cleaned_text: str) -> Column:
    """Split the output of ``remove_punctuation`` into ``name:value`` tokens, or return null if it is malformed."""
    return F.expr(
        f"if({cleaned_text} RLIKE r'{POSITIONAL_RECORD_PATTERN}', split({cleaned_text}, ','), NULL)"
    )


def parse_positional_record(tokens: str) -> Column:
    """Build a record from ``split_positional_tokens``. Splitting on the first colon keeps URLs and IPv6 intact."""
    field_tokens = [f"{tokens}[{position}]" for position in range(4)]
    return _build_record_struct(
        tokens,
        [f"substring({token}, instr({token}, ':') + 1)" for token in field_tokens],
    )


def _build_record_struct(source: str, values: list[str]) -> Column:
    fields = ", ".join(
        f"{value} AS {name}"
        for value, name in zip(values, column_names(LOG_RECORD_SCHEMA), strict=True)
    )
    return F.expr(
        f"if({source} IS NULL, NULL, struct({fields}, string(NULL) AS unreadable))"
    )
