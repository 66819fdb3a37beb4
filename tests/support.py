"""Shared test helpers, including utilities for comparing Spark and DuckDB results."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import SCHEMAS
from tests.made_up_tables import make_arrow_table

TOLERANCE = 1e-9

half_star_ratings = st.integers(0, 10).map(lambda steps: steps / 2)
rating_rows = st.lists(
    st.tuples(
        st.integers(-2, 9),
        st.integers(1, 5),
        st.none() | half_star_ratings,
        st.none() | st.integers(0, 2),
    ),
    min_size=20,
    max_size=120,
)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(owner: type, method: str) -> Iterator[None]:
    """Raise `Stopped` right after the first call to `method`, and expect it from the `with` block."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, method, call_then_raise)
        yield


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.001"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot change the row order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, pc.round(table[name], 6))
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using the schema of table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def root_mean_square(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(values))))
