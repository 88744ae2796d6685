"""Tests for record framing and the positional and JSON parsers. The malformed records are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsieve.functions.records import strip_framing
from botsieve.operators.parsing import (
    REQUEST_FIELDS,
    parse_lines,
    parse_messages,
    find_rejected_lines,
    with_json_fields,
)
from botsieve.schemas import TOPIC_MESSAGES_SCHEMA
from botsieve.sources.tables import read_table
from tests.brute_force import parse_by_name, parse_by_position
from tests.support import assert_same_rows, create_df, to_utc_datetime

RECORD = '{"eventTime": 100, "eventType": "click", "ip": "1.1.1.1", "url": "u"}'
REQUEST = ("1.1.1.1", 100, "click", "u")


def record_with_url(url):
    return RECORD.replace('"u"', f'"{url}"')


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [
            (0, offset, to_utc_datetime(0), payload)
            for offset, payload in enumerate(payloads)
        ],
        TOPIC_MESSAGES_SCHEMA,
    )


def parse_all(spark, payloads, parser):
    parsed_df = parse_messages(create_messages_df(spark, payloads), parser).select(
        "msg_offset", *REQUEST_FIELDS
    )
    requests_by_offset = {
        offset: tuple(request) for offset, *request in parsed_df.collect()
    }
    return [requests_by_offset.get(offset) for offset in range(len(payloads))]


def test_strip_framing_removes_at_most_one_character_from_each_end(spark):
    cases = {
        "": "",
        "[": "",
        "]": "",
        "[]": "",
        ",": "",
        "[{a},": "{a}",
        "{a}]": "{a}",
        "{a}": "{a}",
        "[[a]]": "[a]",
        "{a},]": "{a},",
        "{a}, ": "{a}, ",
        " [{a}": " [{a}",
        "[é😀,": "é😀",
        "a,\u2028": "a,\u2028",
    }
    lines_df = create_df(spark, [(line,) for line in cases], "line STRING")
    assert_same_rows(lines_df.select("line", strip_framing("line")), cases.items())


def test_positional_and_json_parser_edge_cases(spark):
    cases = [
        (RECORD, REQUEST, REQUEST),
        (f"  {RECORD}, ", REQUEST, REQUEST),
        (RECORD.replace("100", '"100"'), REQUEST, REQUEST),
        (RECORD.replace("}", ', "x": 1}'), REQUEST, REQUEST),
        (
            RECORD.replace("1.1.1.1", "2001:db8::1"),
            *2 * [("2001:db8::1", 100, "click", "u")],
        ),
        (record_with_url("https://x/p"), *2 * [(*REQUEST[:3], "https://x/p")]),
        (record_with_url("u?a=1,2"), None, (*REQUEST[:3], "u?a=1,2")),
        (record_with_url("u,b:c"), REQUEST, (*REQUEST[:3], "u,b:c")),
        (record_with_url("a b"), (*REQUEST[:3], "ab"), (*REQUEST[:3], "a b")),
        (record_with_url(r"\u00e9"), (*REQUEST[:3], r"\u00e9"), (*REQUEST[:3], "é")),
        (RECORD.replace("}", ', "url": "last"}'), REQUEST, (*REQUEST[:3], "last")),
        (RECORD.replace('"click"', "null"), ("1.1.1.1", 100, "null", "u"), None),
        (
            '{"ip": "1.1.1.1", "url": "u", "eventTime": 100, "eventType": "click"}',
            None,
            REQUEST,
        ),
        (RECORD.replace('"u"', "1.50"), *2 * [(*REQUEST[:3], "1.50")]),
        (RECORD.replace('"click"', "1e2"), *2 * [("1.1.1.1", 100, "1e2", "u")]),
        (RECORD.replace("100", "-0"), None, None),
        ("a:100,b:click,c:1.1.1.1,d:u", REQUEST, None),
        (RECORD[:-1], REQUEST, None),
        (RECORD.replace('"eventTime"', "'eventTime'"), REQUEST, None),
        *(
            (RECORD.replace("100", time), None, None)
            for time in ['"abc"', "-1", "1.0", "1e3", "12345678901", '"１"']
        ),
        (RECORD.replace(', "url": "u"', ""), None, None),
        ("", None, None),
    ]
    payloads = [text.encode() for text, _, _ in cases] + [None]
    assert parse_all(spark, payloads, "positional") == [
        expected for _, expected, _ in cases
    ] + [None]
    assert parse_all(spark, payloads, "json") == [
        expected for _, _, expected in cases
    ] + [None]


def test_parsers_match_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    tokens = [
        b"",
        b"\xff",
        b"\xc3",
        b"\xa9",
        b"\xe2\x82",
        "é".encode(),
        *(bytes([c]) for c in b'{}[]":, \n\t\\7a'),
    ]
    payloads = []
    for _ in range(3000):
        payload = RECORD.encode()
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(2) :]
            )
        payloads.append(payload)
    texts = [payload.decode(errors="replace") for payload in payloads]

    assert parse_all(spark, payloads, "positional") == [
        parse_by_position(text) for text in texts
    ]
    parsed_df = with_json_fields(
        create_messages_df(spark, payloads), F.col("payload")
    ).orderBy("msg_offset")
    results = [
        reason or tuple(request)
        for reason, *request in parsed_df.select("reason", *REQUEST_FIELDS).collect()
    ]
    assert results == [parse_by_name(text) for text in texts]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text(), st.integers(0, 10**10 - 1), st.text(), st.text()),
        min_size=20,
    ),
    st.booleans(),
)
def test_requests_round_trip_through_json(spark, requests, ensure_ascii):
    records = [
        dict(zip(("ip", "eventTime", "eventType", "url"), request, strict=True))
        for request in requests
    ]
    assert (
        parse_all(
            spark,
            [json.dumps(r, ensure_ascii=ensure_ascii).encode() for r in records],
            "json",
        )
        == requests
    )


def test_long_records_are_not_truncated(spark):
    long_url = "u" * 1_000_000
    payloads = [
        record_with_url(long_url).encode(),
        record_with_url("u" + ",a:b" * 100_000).encode(),
    ]
    assert parse_all(spark, payloads, "positional") == [
        (*REQUEST[:3], long_url),
        REQUEST,
    ]
    assert parse_all(spark, payloads[:1], "json") == [(*REQUEST[:3], long_url)]


def test_every_line_is_parsed_quarantined_or_skipped_as_framing(spark, odd_dir):
    lines_df = read_table(spark, odd_dir, "log_lines")
    key_cols = ["file_name", "line_no"]
    processed_df = (
        parse_lines(lines_df)
        .select(*key_cols)
        .union(find_rejected_lines(lines_df).select(*key_cols))
    )
    assert processed_df.count() == processed_df.distinct().count()
    skipped_lines = {
        row.line_text
        for row in lines_df.join(processed_df, key_cols, "left_anti").collect()
    }
    assert skipped_lines == {"", "  ", "[", "]", "[]", "[ ]", ","}


def test_unknown_parser_is_rejected(spark):
    with pytest.raises(ValueError, match="parser"):
        parse_messages(create_messages_df(spark, []), "csv")
