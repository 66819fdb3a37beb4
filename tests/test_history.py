"""Tests that loads into the rating history are idempotent, order-independent and atomic."""

from datetime import datetime

import pytest

from halfstar.plans.history import CurrentRatings, RatingLog
from halfstar.queries import loading
from halfstar.sources.store import PendingSnapshot, Store
from tests.support import collect_sorted_rows, stopping_after, make_df

HISTORY = [
    (1, 1, 2.0, 100),
    (1, 1, 3.0, 100),
    (1, 1, 5.0, None),
    (1, 2, 3.0, 100),
    (1, 3, 3.0, None),
    (1, 4, None, 900),
]
FIRST_LOAD = [(10, 1, 1, 1.0, 99), (11, 1, 2, 3.0, 100), (12, 1, 3, 5.0, None)]
SECOND_LOAD = [(13, 1, 3, 1.0, None), (14, 1, 4, 4.0, 5), (15, 1, 1, None, 999)]
EXPECTED_CURRENT_RATINGS = [
    (1, 1, 3.0, 100, None, "kept"),
    (1, 2, 3.0, 100, 11, "updated"),
    (1, 3, 1.0, None, 13, "updated"),
    (1, 4, 4.0, 5, 14, "inserted"),
]


def make_new_ratings_df(spark, rows: list[tuple]):
    return make_df(spark, "new_ratings", [(*row, datetime(2020, 1, 1)) for row in rows])


def test_append_is_idempotent_and_matches_columns_by_name(spark, tmp_path):
    log = RatingLog(spark, tmp_path)
    load_df = make_new_ratings_df(spark, FIRST_LOAD)
    log.create(make_df(spark, "ratings", HISTORY))
    with stopping_after(PendingSnapshot, "append"):
        log.append(load_df)
    assert log.read().count() == len(HISTORY)

    log.append(load_df.select(load_df.columns[::-1]))
    log.append(load_df)
    stored_rows = collect_sorted_rows(log.read().select(*loading.DELIVERY_COLUMNS))
    assert [row[0] for row in stored_rows[: len(HISTORY)]] == [None] * len(HISTORY)
    assert stored_rows[len(HISTORY) :] == FIRST_LOAD


@pytest.mark.parametrize(
    "loads",
    [(FIRST_LOAD, SECOND_LOAD), (SECOND_LOAD, FIRST_LOAD, FIRST_LOAD + SECOND_LOAD)],
)
def test_merge_keeps_latest_rating_regardless_of_load_order(spark, tmp_path, loads):
    current_ratings = CurrentRatings(spark, tmp_path)
    current_ratings.create(make_df(spark, "ratings", HISTORY))
    for load in loads:
        current_ratings.merge(make_new_ratings_df(spark, load))
    assert collect_sorted_rows(current_ratings.read()) == EXPECTED_CURRENT_RATINGS
    current_ratings.compact()
    assert collect_sorted_rows(current_ratings.read()) == EXPECTED_CURRENT_RATINGS


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    current_ratings = CurrentRatings(spark, tmp_path)
    current_ratings.create(make_df(spark, "ratings", HISTORY))
    rows_before = collect_sorted_rows(current_ratings.read())
    with stopping_after(PendingSnapshot, "append"):
        current_ratings.merge(make_new_ratings_df(spark, FIRST_LOAD))
    assert collect_sorted_rows(current_ratings.read()) == rows_before


@pytest.mark.parametrize(
    "query", [loading.append_new_ratings, loading.merge_new_ratings]
)
def test_rerun_writes_no_new_version(spark, odd_dir, tmp_path, query):
    first_result = collect_sorted_rows(query(spark, odd_dir, tmp_path))
    snapshot_id = Store(spark, tmp_path).latest().identity
    assert collect_sorted_rows(query(spark, odd_dir, tmp_path)) == first_result
    assert Store(spark, tmp_path).latest().identity == snapshot_id


def test_append_deduplicates_by_load_id_when_given(spark, tmp_path):
    log = RatingLog(spark, tmp_path)
    row = (1, 1, 4.0, 0)
    for load_id, n_rows in (("monday", 1), ("tuesday", 1), ("tuesday", 2)):
        log.append(make_df(spark, "ratings", [row] * n_rows), load_id)
    assert collect_sorted_rows(log.read()) == [row, row]
