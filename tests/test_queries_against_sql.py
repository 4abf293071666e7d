"""Tests that each built-in query with reference SQL matches the DuckDB result."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from quayside.queries.catalog import discover_queries
from tests.support import assert_same_table, connect_duckdb

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, tables, results, request):
    expected = pa.table(
        connect_duckdb(request.getfixturevalue(tables)).sql(STATEMENTS[name])
    )
    assert_same_table(results[name, tables].result(), expected)
