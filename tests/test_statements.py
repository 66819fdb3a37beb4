"""Test that each deterministic query matches its reference SQL and has a scalable physical plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from halfstar.queries import all_queries, get_reference_sql
from tests.support import assert_tables_equal, run_sql, get_sample_data_dir

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CASES = ("sample", "odd_rows_without_broadcasts", "no_rows")

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def setups(
    spark, large_scale_spark, odd_dir, empty_dir
) -> dict[str, tuple[SparkSession, str]]:
    return {
        "sample": (spark, get_sample_data_dir("sf0.001")),
        "odd_rows_without_broadcasts": (large_scale_spark, odd_dir),
        "no_rows": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the result and executed plan of each selected query and case.

    Queries run concurrently because a single query leaves cores idle.
    """

    def run_query(name: str, case: str) -> tuple[pa.Table, str]:
        result_df = QUERIES_WITH_SQL[name](*setups[case])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_params = [
        (item.callspec.params["name"], item.callspec.params["case"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {key: pool.submit(run_query, *key) for key in selected_params}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(results, setups, name, case):
    _, data_dir = setups[case]
    actual, plan = results[name, case].result()
    assert_tables_equal(
        actual, run_sql(data_dir, get_reference_sql(QUERIES_WITH_SQL[name]))
    )
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
