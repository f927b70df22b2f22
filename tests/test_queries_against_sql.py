"""Check that each query with an exact result matches its SQL statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from showledger.queries.registry import QUERIES
from showledger.queries.statements import statement, list_statement_names
from tests.support import assert_same_rows, connect_duckdb

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def compare(spark, folder, name) -> None:
    connection = connect_duckdb(folder)
    expected = connection.sql(statement(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]

    result_df = QUERIES[name](spark, str(folder))

    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    params = [test.callspec.params for test in tests]
    cases = [
        (folders[case["folder"]], case["name"])
        for case in params
        if case["folder"] in folders
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, spark, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_duckdb_result(comparisons, folder, name):
    comparisons[folder, name].result()
