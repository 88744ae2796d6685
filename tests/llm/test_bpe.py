"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
from functools import cache
from itertools import compress
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.llm.bpe import decode_batch, decode_ids, encode_batch, encode_texts
from botsieve.llm.pretokens import split_pretokens
from botsieve.llm.queries import token_round_trip
from botsieve.llm.recipe import RANK_FILE
from botsieve.llm.vocabulary import PerfectHash, Vocabulary
from tests.llm.support import (
    assert_columns_preserved,
    read_texts,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"''  \n\t\x1c\x85 stmdrSé7²!😀漢",
    "re",
    "ve",
    "ll",
    "aaaa",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


@cache
def tokenizers(rank_file=RANK_FILE):
    path = Path(os.environ["TOKENIZER_DIR"], rank_file)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Vocabulary.from_file(path), tiktoken.Encoding(
        "t", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(TEXTS)
def test_pretokens_match_reference_regex(texts):
    pretokens, offsets = split_pretokens(
        pa.array(["skipped", *texts], pa.large_binary()).slice(1)
    )
    for i, text in enumerate(texts):
        row_pretokens = pretokens[offsets[i] : offsets[i + 1]].to_pylist()
        assert [pretoken.decode() for pretoken in row_pretokens] == regex.findall(
            PRETOKENIZE_PATTERN, text
        )


@pytest.mark.parametrize(
    ("member", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\t", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(member, pattern):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    _, offsets = split_pretokens(
        pa.array([member + character for character in characters], pa.large_binary())
    )
    same_class_chars = "".join(compress(characters, offsets[1:] - offsets[:-1] == 1))
    assert (
        same_class_chars == bytes(matcher.encode_ordinary("".join(characters))).decode()
    )


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=200, deadline=None)
@given(
    texts=TEXTS
    | st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"])), max_size=3)
)
def test_token_ids_match_tiktoken_and_round_trip(rank_file, texts):
    vocabulary, reference_tokenizer = tokenizers(rank_file)
    ids = encode_batch(pa.array(texts, pa.binary()), vocabulary)
    assert ids.to_pylist() == [
        reference_tokenizer.encode_ordinary(text) for text in texts
    ]
    assert decode_batch(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 256, 4096, 5001])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = [str(i).encode() for i in range(size)]
    assert sorted(PerfectHash(keys).slots(keys).tolist()) == list(range(size))


def test_decode_returns_null_only_for_rows_with_unknown_ids():
    ids = pa.array(
        [[0], [64, 65], [64, 99_999], [], [-1], [None], [66]], pa.list_(pa.int32())
    ).slice(1)
    assert decode_batch(ids, tokenizers()[0]).to_pylist() == [
        b"ab",
        None,
        b"",
        None,
        None,
        b"c",
    ]


def test_round_trip_query_checksums_match_tiktoken(spark, any_corpus):
    def make_expected_row(doc_id, text):
        ids = tokenizers()[1].encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, ids)), text)
            ),
        )

    expected = [
        make_expected_row(doc_id, text or "")
        for doc_id, text in read_texts(any_corpus).items()
    ]
    assert_same_rows(token_round_trip(spark, any_corpus), expected)


def test_batch_slicing_preserves_row_alignment(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "long " * 500_000),
        (2, None),
        (3, "longer " * 700_000),
        (4, "end"),
    ]
    docs = with_conflicting_columns(create_texts_df(spark, rows)).coalesce(1)
    result = decode_ids(encode_texts(docs, tokenizers()[0]), tokenizers()[0]).toArrow()
    assert_columns_preserved(result)
    assert_same_rows(
        result.select(["doc_id", "decoded"]),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
