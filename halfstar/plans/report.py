"""Publish all of the report's tables and chart statistics to a single directory."""

from functools import partial

from pyspark.sql import SparkSession

from halfstar.models.additive import leaderboard
from halfstar.operators.splits import TRAIN
from halfstar.plans.analysis import AnalysisSettings, AnalysisStages, split_ratings
from halfstar.plans.exploration import Tallies
from halfstar.plans.ingest import CATALOGUE
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import output_folder
from halfstar.sources.store import PendingSnapshot, Store, Snapshot

SUMMARY_TABLES = (
    "user_mean_histogram",
    "movie_mean_histogram",
    "genre_summary",
    "user_genre_boxes",
    "movie_stats",
    "popularity_trend_line",
    "top_title_yearly_trend",
    "release_year_stats",
)
PILOT_TABLES = ("pilot_forest_importance", "pilot_forest_error_curve")
FOREST_TABLES = (
    "forest_feature_importance",
    "forest_prediction_histogram",
    "forest_errors",
    "actual_vs_predicted",
)


def publish_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    report_dir: str,
    settings: AnalysisSettings = AnalysisSettings(),
    analysis_dir: str | None = None,
) -> Snapshot:
    """Atomically publish the report's sixteen tables, superseding any previous report.

    If `analysis_dir` is given, reuse the splits and models that `run_analysis` wrote there and
    add any that are missing.
    """
    stages = AnalysisStages(spark, output_folder(spark, analysis_dir), settings)
    splits = stages.splits(ratings_path, movies_path)
    focus = stages.focus(splits)

    def write_summaries(draft: PendingSnapshot) -> None:
        aggregates = Tallies.of(
            split_ratings(splits, TRAIN), splits.read(CATALOGUE), focus
        )
        builders = aggregates.summary_tables()
        draft.write_all({name: builders[name] for name in SUMMARY_TABLES})

    def write_model_results(draft: PendingSnapshot) -> None:
        features, pilot, forest = stages.models(splits, focus)
        draft.write_all(
            {
                "movie_year_bias": lambda: features.read("movie_year_biases").drop(
                    "total"
                ),
                "model_leaderboard": lambda: leaderboard(features.read(TRAIN)),
                **{name: partial(pilot.read, name) for name in PILOT_TABLES},
                **{name: partial(forest.read, name) for name in FOREST_TABLES},
            }
        )

    def write(draft: PendingSnapshot) -> None:
        run_in_parallel(
            spark, partial(write_model_results, draft), partial(write_summaries, draft)
        )

    return Store(spark, report_dir).publish(write)
