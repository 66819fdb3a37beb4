"""Test that streaming jobs recover from failures without losing or duplicating rows."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.queries import all_queries, get_reference_sql, streams
from halfstar.sources.replay import replay_stream
from halfstar.sources.store import Store
from halfstar.sources.streams import read_file_stream
from halfstar.sources.tables import Tables
from halfstar.streaming.job import STREAM_METADATA_KEY, StreamJob
from halfstar.streaming.ratings import MovieStats, RatingDistribution
from tests.made_up_tables import make_arrow_table, make_edge_case_rows, write_tables
from tests.support import Stopped, assert_tables_equal, collect_sorted_rows, run_sql

STREAM_QUERIES = [
    query for query in all_queries().values() if query.__module__ == streams.__name__
]


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    commit_batch = StreamJob.commit_batch
    attempted_batch_ids = []

    def flaky_commit(job, batch_df, batch_id):
        def write_and_fail(draft):
            job.write_batch(batch_df, draft)
            raise Stopped

        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            job.store.update(write_and_fail, STREAM_METADATA_KEY, batch_id)
        commit_batch(job, batch_df, batch_id)
        if attempted_batch_ids == [0, 1, 1]:
            raise Stopped

    monkeypatch.setattr(StreamJob, "commit_batch", flaky_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            query(spark, odd_dir, tmp_path)
    result_df = query(spark, odd_dir, tmp_path)
    assert attempted_batch_ids == [0, 1, 1, 1, 2]
    assert_tables_equal(result_df.toArrow(), run_sql(odd_dir, get_reference_sql(query)))


def run_one_batch_and_append_history(spark, query, folder) -> str:
    """Run one micro-batch, append to the historical ratings, and return the data directory."""
    rows_by_table = make_edge_case_rows()
    commit_batch = StreamJob.commit_batch
    data_dir = write_tables(folder / "data", rows_by_table)

    def commit_and_fail(job, batch_df, batch_id):
        commit_batch(job, batch_df, batch_id)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "commit_batch", commit_and_fail)
        query(spark, data_dir, folder / "job")
    extra_ratings = [
        (user_id, movie_id, 0.5, 1)
        for user_id, movie_id, _, _ in rows_by_table["ratings"]
    ]
    pq.write_table(
        make_arrow_table("ratings", rows_by_table["ratings"] + extra_ratings),
        f"{data_dir}/ratings.parquet",
    )
    return data_dir


@pytest.mark.parametrize(
    "query", [streams.stream_predict_requests, streams.stream_error_monitor]
)
def test_resumed_stream_reuses_original_model(spark, odd_dir, tmp_path, query):
    result_df = query(
        spark,
        run_one_batch_and_append_history(spark, query, tmp_path),
        tmp_path / "job",
    )
    assert_tables_equal(result_df.toArrow(), run_sql(odd_dir, get_reference_sql(query)))


def test_running_totals_reject_changed_history(spark, tmp_path):
    data_dir = run_one_batch_and_append_history(
        spark, streams.stream_movie_stats, tmp_path
    )
    with pytest.raises(ValueError, match="another history"):
        streams.stream_movie_stats(spark, data_dir, tmp_path / "job")


def test_restart_reads_history_only_if_its_id_changed(spark, odd_dir, tmp_path):
    history_df = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    unreadable_df = history_df.selectExpr(
        "movie_id", "double(raise_error('read again')) AS rating"
    )
    expected = collect_sorted_rows(
        MovieStats(spark, tmp_path, history_df, "files").read()
    )
    assert (
        collect_sorted_rows(MovieStats(spark, tmp_path, unreadable_df, "files").read())
        == expected
    )
    assert (
        collect_sorted_rows(
            MovieStats(spark, tmp_path, history_df, "moved files").read()
        )
        == expected
    )


def test_every_delivery_is_stored_or_quarantined(spark, odd_dir, tmp_path):
    stored_df = streams.stream_ingest_ratings(spark, odd_dir, tmp_path)
    quarantine_df = Store(spark, tmp_path / "tables").latest().read("quarantine")
    assert quarantine_df.count() > 0 == quarantine_df.dropna().count()
    delivery_ids = [(row[0],) for row in make_edge_case_rows()["new_ratings"]]
    assert (
        collect_sorted_rows(stored_df.union(quarantine_df).select("delivery_id"))
        == delivery_ids
    )


def test_running_job_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RatingDistribution(spark, tmp_path / "job")
    stream_df = read_file_stream(spark, landing_dir, job.READS)
    assert collect_sorted_rows(job.drain(stream_df)) == []

    streaming_query = job.start(stream_df, every="100 milliseconds")
    try:
        for n in (1, 2):
            (tmp_path / "upload").write_text("1::1::4.5::0\n1::1::4.50::0\n")
            (tmp_path / "upload").rename(landing_dir / f"{n}.dat")
            streaming_query.processAllAvailable()
            assert collect_sorted_rows(job.read()) == [(4.5, 2 * n)]
    finally:
        streaming_query.stop()


def test_rejects_existing_tables_without_checkpoint(spark, odd_dir, tmp_path):
    streams.stream_rating_distribution(spark, odd_dir, tmp_path / "job")
    shutil.copytree(tmp_path / "job/tables", tmp_path / "copy/tables")
    with pytest.raises(StreamingQueryException, match="together"):
        streams.stream_rating_distribution(spark, odd_dir, tmp_path / "copy")


def test_replay_rejects_changed_source_data_for_existing_job(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "data", {}))
    replay_stream(tables, "rating_lines", tmp_path / "job")
    write_tables(tmp_path / "data", {"rating_lines": [(1, "1::1::1::1")]})
    with pytest.raises(ValueError, match="new folder"):
        replay_stream(tables, "rating_lines", tmp_path / "job")
