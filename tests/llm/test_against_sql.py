"""Check the corpus queries that have a SQL equivalent against DuckDB."""

import pytest

from botsieve.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "quality_verdicts", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, any_corpus, name):
    actual = getattr(queries, name)(spark, any_corpus).toArrow()
    expected = run_sql(getattr(queries_sql, name.upper()), any_corpus)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
