"""Tests that compare each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetledger.catalog import all_queries, get_reference_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def run_query(name, tables):
        result_df = QUERIES[name](spark, data_dirs[tables])
        return data_dirs[tables], result_df.columns, collect_sorted_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, tables):
    data_dir, columns, rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(
        data_dir, get_reference_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert (
        rows or tables != "odd"
    ), "the odd tables should give every query something to return"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    _, _, rows = results[name, tables].result()
    assert rows == []
