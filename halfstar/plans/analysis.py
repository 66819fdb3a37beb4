"""End-to-end analysis and reporting pipeline for a ratings file and a catalogue file.

    splits -- (focus) -+- exploration
                       +- features -+- pilot
                                    +- forest -- errors

Each stage publishes to a directory named after it and records its inputs. A rerun skips stages
that are complete and up to date, and independent stages run in parallel.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.additive import METHODS, leaderboard
from halfstar.models.forest import (
    FINAL,
    FINAL_FRACTION,
    PILOT,
    PILOT_FRACTION,
    Forest,
    ForestSettings,
)
from halfstar.operators import charts
from halfstar.operators.splits import TEST, TRAIN, VALIDATION, SplitSettings
from halfstar.plans.exploration import Tallies
from halfstar.plans.focus import Focus, choose_focus
from halfstar.plans.forest_run import (
    FOREST_ERRORS,
    FOREST_METHODS,
    forest_tables,
    sample_features,
    write_features,
    write_forest_results,
)
from halfstar.plans.ingest import CATALOGUE, ingest_and_split
from halfstar.session import run_in_parallel
from halfstar.sources.store import PendingSnapshot, Store, Snapshot
from halfstar.sources.tables import RATING_COLUMNS

ERRORS_TABLE = "errors"


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings for the analysis pipeline.

    A `forest_fraction` of 1 trains the final forest on the whole training split. If `focus` is
    None, the genres and the featured year are derived from the training split.
    """

    split: SplitSettings = SplitSettings()
    pilot: ForestSettings = PILOT
    pilot_fraction: float = PILOT_FRACTION
    forest: ForestSettings = FINAL
    forest_fraction: float = FINAL_FRACTION
    focus: Focus | None = Focus()


@dataclass(frozen=True)
class AnalysisStages:
    """The stages of the analysis pipeline. Each takes the outputs of its upstream stages."""

    spark: SparkSession
    folder: str
    settings: AnalysisSettings = AnalysisSettings()

    def splits(self, ratings_path: str, movies_path: str) -> Snapshot:
        """Publish the catalogue, the three splits, and the rejected lines and rows."""
        splits_dir = f"{self.folder}/splits"
        return ingest_and_split(
            self.spark, ratings_path, movies_path, splits_dir, self.settings.split
        )

    def focus(self, splits: Snapshot) -> Focus:
        """Return the configured focus, or else the training split's most-rated genres and year."""

        def write(pending: PendingSnapshot) -> None:
            choose_focus(pending, split_ratings(splits, TRAIN), splits.read(CATALOGUE))

        return self.settings.focus or Focus.load(
            self._publish("focus", write, splits.identity)
        )

    def exploration(self, splits: Snapshot, focus: Focus) -> Snapshot:
        """Publish the counts, summaries and chart tables for the training split."""

        def write(pending: PendingSnapshot) -> None:
            aggregates = Tallies.of(
                split_ratings(splits, TRAIN), splits.read(CATALOGUE), focus
            )
            pending.write_all(
                {**aggregates.summary_tables(), **aggregates.count_tables()}
            )

        return self._publish("exploration", write, splits.identity, focus)

    def features(self, splits: Snapshot, focus: Focus) -> Snapshot:
        """Publish the training split's bias tables and each split's features derived from them."""

        def write(pending: PendingSnapshot) -> None:
            read_split = partial(split_ratings, splits)
            write_features(pending, read_split, splits.read(CATALOGUE), focus.genres)

        return self._publish("features", write, splits.identity, focus.genres)

    def pilot(self, features: Snapshot, focus: Focus) -> Snapshot:
        """Train a pilot forest and publish its feature importances and test error curve."""
        settings = self.settings.pilot.for_genres(focus.genres)
        fraction = self.settings.pilot_fraction

        def write(pending: PendingSnapshot) -> None:
            forest = Forest.fit(sample_features(features, fraction), settings)
            pending.write_all(
                {
                    "pilot_forest_importance": lambda: forest.importance_table(
                        self.spark
                    ),
                    "pilot_forest_error_curve": lambda: forest.error_curve(
                        features.read(TEST)
                    ),
                }
            )

        return self._publish("pilot", write, features.identity, settings, fraction)

    def forest(self, features: Snapshot, focus: Focus) -> Snapshot:
        """Publish the final forest and its summary, importances, predictions, errors and charts."""
        settings = self.settings.forest.for_genres(focus.genres)
        fraction = self.settings.forest_fraction

        def write(pending: PendingSnapshot) -> None:
            forest = Forest.fit(sample_features(features, fraction), settings)
            held_out_dfs = features.read(TEST), features.read(VALIDATION)
            (test_df, validation_df), saved_forest = run_in_parallel(
                self.spark,
                partial(write_forest_results, pending, forest, *held_out_dfs),
                partial(forest.save, pending),
            )
            chart_df = validation_df.select(*RATING_COLUMNS, "prediction")
            pending.write_all(
                {
                    **forest_tables(saved_forest, test_df),
                    "forest_prediction_histogram": lambda: charts.star_histogram(
                        test_df
                    ),
                    "actual_vs_predicted": lambda: charts.actual_vs_predicted(chart_df),
                }
            )

        return self._publish("forest", write, features.identity, settings, fraction)

    def models(self, splits: Snapshot, focus: Focus) -> list[Snapshot]:
        """Run the `features`, `pilot` and `forest` stages and return their snapshots."""
        features = self.features(splits, focus)
        forest_stages = partial(self.pilot, features, focus), partial(
            self.forest, features, focus
        )
        return [features, *run_in_parallel(self.spark, *forest_stages)]

    def errors(self, features: Snapshot, forest: Snapshot) -> Snapshot:
        """Publish the additive models' training errors, then the forest's held-out errors."""

        def write(pending: PendingSnapshot) -> None:
            additive_errors = leaderboard(features.read(TRAIN))
            method_order = F.lit([*METHODS, *FOREST_METHODS.values()])
            position = F.array_position(method_order, F.col("method")).cast("int")
            forest_errors = forest.read(FOREST_ERRORS).withColumn("place", position)
            pending.write(
                ERRORS_TABLE,
                additive_errors.union(forest_errors.select(additive_errors.columns)),
            )

        return self._publish(ERRORS_TABLE, write, forest.identity)

    def _publish(
        self, stage: str, write: Callable[[PendingSnapshot], None], *inputs: object
    ) -> Snapshot:
        store = Store(self.spark, f"{self.folder}/{stage}")
        return store.publish(write, " ".join(map(str, inputs)))


def split_ratings(splits: Snapshot, split: str) -> DataFrame:
    """Read the four rating columns of a stored split."""
    return splits.read(split).select(*RATING_COLUMNS)


def run_analysis(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str,
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Run or resume all stages and return the stored `method`, `place`, `n_rows` and `rmse`."""
    stages = AnalysisStages(spark, str(out_dir), settings)
    splits = stages.splits(ratings_path, movies_path)
    focus = stages.focus(splits)
    (features, _, forest), _ = run_in_parallel(
        spark,
        partial(stages.models, splits, focus),
        partial(stages.exploration, splits, focus),
    )
    return stages.errors(features, forest).read(ERRORS_TABLE)
