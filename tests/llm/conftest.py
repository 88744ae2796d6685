"""Shared fixtures for corpus data directories."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    write_corpus,
)

EDGE_CASE_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [0.0, 0.0],
    [-0.001, 0.001],
    [900.0, -7.5],
]

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "https://example.com",
    "https://example.com?x=/en/",
    "HTTPS://WWW.Example.COM/en/1#top",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/",
    "https://myexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:8080/en/",
    "https://com/",
    "https://É.net/fr/é\n",
    "https://a.org/net/es/?u=http://b.net/es/",
    "https://a.org/x.com/",
    "https://best-casino.example.org/a",
    "https://casinos.example.org/casino",
    "https://casino.example.com/de/",
    "https://a.org/shop/cart?id=1",
    "https://a.org/cartoons/setup.exe",
    f"https://{'a.' * 2000}net/es/{'b/' * 2000}",
]


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_document_rows(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[:6],
                *(generate_text(seed % 20) for seed in range(30)),
            ]
        ),
        embeddings=[(10 * i, vector) for i, vector in enumerate(8 * EDGE_CASE_VECTORS)],
        pages=list(enumerate(2 * EDGE_CASE_URLS)),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
