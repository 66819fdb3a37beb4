"""Tests for the stored outputs and resume behaviour of the multi-stage pipelines."""

from dataclasses import replace
from pathlib import Path

import pytest
from halfstar.models.forest import FINAL, PILOT, Forest
from halfstar.plans.analysis import AnalysisSettings, run_analysis
from halfstar.plans.forest_run import FOREST_ERRORS, run_forest
from halfstar.queries import all_queries, get_reference_sql
from halfstar.queries.biases import STORE_BIAS_MODEL_SQL
from halfstar.queries.predictions import MODEL_LEADERBOARD_SQL
from halfstar.queries.splits import THREE_WAY_SPLIT_SQL
from halfstar.sources.store import Store, Snapshot
from halfstar.sources.tables import Tables
from tests.made_up_tables import make_edge_case_rows
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stopping_after,
)

FAST_SETTINGS = AnalysisSettings(
    pilot=replace(PILOT, n_trees=4, max_depth=2),
    pilot_fraction=0.2,
    forest=replace(FINAL, n_trees=3, max_depth=3),
    forest_fraction=0.5,
)
STAGES = ("splits", "exploration", "features", "pilot", "forest", "errors")
RATING_COLUMNS_SQL = "user_id, movie_id, rating, rated_at"

# CTEs that shadow the `ratings` table with its training split.
TRAINING_SPLIT_CTE = f"""
WITH assigned AS MATERIALIZED ({THREE_WAY_SPLIT_SQL}),
ratings AS (SELECT {RATING_COLUMNS_SQL} FROM assigned WHERE split = 'train')"""


@pytest.fixture(scope="module")
def text_files(tmp_path_factory) -> list[Path]:
    paths = [
        tmp_path_factory.mktemp("text") / name
        for name in ("rating_lines", "movie_lines")
    ]
    for path in paths:
        lines = [f"{line}\n" for _, line in reversed(make_edge_case_rows()[path.name])]
        path.write_text("".join(lines), encoding="utf-8")
    return paths


@pytest.fixture(scope="module")
def analysis_dir(spark, text_files, tmp_path_factory) -> Path:
    """Return the output directory of an analysis interrupted during training and then resumed."""
    folder = tmp_path_factory.mktemp("analysis")
    with stopping_after(Forest, "importance_table"):
        run_analysis(spark, *text_files, folder, FAST_SETTINGS)
    assert get_stage_versions(spark, folder, STAGES) == [1, 1, 1, 0, 0, 0]
    run_analysis(spark, *text_files, folder, FAST_SETTINGS)
    return folder


def get_stage_versions(spark, folder: Path, stages) -> list[int]:
    return [Store(spark, folder / stage).latest().number for stage in stages]


def assert_matches_sql(
    snapshot: Snapshot, query_names, data_dir: str, ctes: str
) -> None:
    for name in query_names:
        statement = f"{ctes} SELECT * FROM ({get_reference_sql(all_queries()[name])})"
        assert_tables_equal(snapshot.read(name).toArrow(), run_sql(data_dir, statement))


def test_row_counts_reconcile_with_input_lines(spark, analysis_dir):
    counts = dict(Store(spark, analysis_dir / "splits").latest().notes["row_counts"])
    assert (
        counts.pop("lines")
        == len(make_edge_case_rows()["rating_lines"])
        == sum(counts.values())
    )
    assert len(counts) == 5 and all(counts.values())


def test_final_forest_summary_uses_test_split(spark, analysis_dir):
    snapshot = Store(spark, analysis_dir / "forest").latest()
    test_metrics = (
        snapshot.read(FOREST_ERRORS).where("method = 'RF model Test Data'").first()
    )
    for name in ("forest_summary", "forest_error_curve"):
        row = (
            snapshot.read(name)
            .where(f"n_trees = {FAST_SETTINGS.forest.n_trees}")
            .first()
        )
        assert (row.n_rows, row.mse) == pytest.approx(
            (test_metrics.n_rows, test_metrics.rmse**2)
        )


def test_rerun_recomputes_only_affected_stages(spark, text_files, analysis_dir):
    initial_versions = get_stage_versions(spark, analysis_dir, STAGES)
    assert initial_versions[:4] == [1, 1, 1, 1]
    for _ in range(2):
        errors_df = run_analysis(
            spark, *text_files, analysis_dir, replace(FAST_SETTINGS, forest_fraction=1)
        )
        assert get_stage_versions(spark, analysis_dir, STAGES) == [
            *initial_versions[:4],
            initial_versions[4] + 1,
            initial_versions[5] + 1,
        ]
    assert collect_sorted_rows(errors_df.select("place")) == [
        (rank,) for rank in range(1, 11)
    ]


def test_saved_forest_is_reused_after_interruption(spark, odd_dir, tmp_path):
    paths = [Tables(spark, odd_dir).path(name) for name in ("ratings", "movies")]
    stages = ("splits", "model", "results")
    with stopping_after(Forest, "predict"):
        run_forest(spark, *paths, tmp_path, settings=FAST_SETTINGS.forest)
    assert get_stage_versions(spark, tmp_path, stages) == [1, 1, 0]

    results = run_forest(spark, *paths, tmp_path, settings=FAST_SETTINGS.forest)
    assert get_stage_versions(spark, tmp_path, stages) == [1, 1, 1]
    prediction_counts = [
        results.read(f"{split}_predictions").count() for split in ("test", "validation")
    ]
    assert [
        row[1] for row in collect_sorted_rows(results.read(FOREST_ERRORS))
    ] == prediction_counts
