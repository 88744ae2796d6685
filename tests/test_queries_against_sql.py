"""Compare every query that has reference SQL against DuckDB on sample, edge-case and empty tables.

Broadcast joins are disabled for the edge-case tables, so every join uses the same strategy as on very large data.
Small Spark jobs are mostly idle, so all selected queries run concurrently and each test waits for its own result.
"""

import importlib
import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from botsieve.plans import marking_sql, replays_sql
from botsieve.plans.catalog import QUERIES
from tests.support import NO_BROADCASTS, assert_same_rows, run_sql

# These queries generate non-deterministic IDs that the reference SQL cannot reproduce.
SQL_WITHOUT_IDS = {
    "backfill_logs_to_marked_store": marking_sql.BACKFILLED_REQUESTS_WITHOUT_IDS,
    "stream_logs_to_marked_store": replays_sql.MARKED_LOG_LINES_WITHOUT_IDS,
}


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name),
        query_name.upper(),
        SQL_WITHOUT_IDS.get(query_name),
    )


@pytest.fixture(scope="module")
def data_dirs(request, odd_dir, empty_dir):
    sample = (
        {"sample": request.getfixturevalue("sample_dir")}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {**sample, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(tables, name):
        session = spark.newSession()
        for key, value in NO_BROADCASTS.items() if tables == "odd" else ():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dirs[tables]).toArrow()

    # PySpark initializes foreachBatch on first use, and that initialization is not thread-safe.
    run_query("empty", "stream_land_requests")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [case for case in selected_cases if case["tables"] in data_dirs]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, data_dirs, tables, name):
    if tables not in data_dirs:
        pytest.skip("TEST_DATA_DIR is not set")
    actual = results[tables, name].result()
    if name in SQL_WITHOUT_IDS:
        assert len(actual["id"].drop_null().unique()) == len(actual)
        actual = actual.drop_columns("id")
    expected = run_sql(get_reference_sql(name), data_dirs[tables])
    assert len(expected) > 0 or tables == "empty"
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, tables, name
):
    assert len(results[tables, name].result()) == 0
