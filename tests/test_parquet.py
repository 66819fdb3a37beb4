"""Tests that Parquet writes are compressed, avoid a sort and restore the session config."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter

from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from tests.support import collect_sorted_rows, settings

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_compression_codecs(df: DataFrame) -> set[str]:
    footers = [pq.read_metadata(urlparse(path).path) for path in df.inputFiles()]
    return {footer.row_group(0).column(0).compression for footer in footers}


@pytest.mark.parametrize(
    "chosen, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, tmp_path, chosen, codec
):
    df = spark.range(100, numPartitions=1)
    with settings(spark, chosen):
        stored_df = Store(spark, tmp_path).publish_table("numbers", df).read("numbers")
        assert (
            get_compression_codecs(stored_df)
            == get_compression_codecs(materialize(df))
            == {codec}
        )


@pytest.mark.parametrize(
    "chosen, in_force", [({}, "8"), ({MAX_WRITERS_CONF_KEY: "2"}, "2")]
)
def test_partitioned_writes_use_concurrent_writers(
    spark, tmp_path, monkeypatch, chosen, in_force
):
    original_write = DataFrameWriter.parquet
    recorded_limits = []

    def recording_write(*args, **kwargs):
        original_write(*args, **kwargs)
        recorded_limits.append(spark.conf.get(MAX_WRITERS_CONF_KEY))

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    df = spark.range(100, numPartitions=2).selectExpr(
        "id", "concat('t', id % 10) AS name"
    )
    with settings(spark, chosen):
        materialized_df, snapshot = run_in_parallel(
            spark,
            lambda: materialize(df, partition_by=["name"]),
            lambda: Store(spark, tmp_path).publish(
                lambda pending: pending.route(df, "name", ["t9"])
            ),
        )
        assert spark.conf.get(MAX_WRITERS_CONF_KEY, None) == chosen.get(
            MAX_WRITERS_CONF_KEY
        )
    assert recorded_limits == [in_force] * 2
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(df)
    assert collect_sorted_rows(snapshot.read("t9")) == [
        (number,) for number in range(9, 100, 10)
    ]


def test_failed_write_restores_session_config(spark):
    with pytest.raises(AnalysisException):
        materialize(spark.range(3), partition_by=["missing"])
    assert spark.conf.get(MAX_WRITERS_CONF_KEY, None) is None
