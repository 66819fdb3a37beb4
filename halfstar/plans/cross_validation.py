"""Tune the bias shrinkage by cross-validation and persist the best model.

    model -- results

Each stage publishes to a directory named after it, and a rerun skips stages that are up to date.
The model is saved before any held-out rating is read, so they cannot leak into model selection.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES
from halfstar.models import validation
from halfstar.models.bias import BiasModel
from halfstar.sources.files import file_fingerprint
from halfstar.sources.store import PendingSnapshot, Store, Snapshot
from halfstar.sources.tables import read_table

TRIALS_TABLE = "trials"
SHRINKAGE_ERRORS_TABLE = "shrinkage_errors"

# Errors equal to this many decimals are tied, since floating-point sums depend on row order.
COMPARISON_DECIMALS = 9


@dataclass(frozen=True)
class CrossValidationSettings:
    """Settings for the shrinkage grid search.

    A shrinkage of k treats every group as if it had k additional ratings at the global mean.
    """

    shrinkages: Sequence[float] = (0, 1, 2, 5, 10, 20, 50)
    n_folds: int = validation.NUM_FOLDS
    seed: int = validation.FOLD_SEED
    genres: Sequence[str] = MAIN_GENRES


def run_cross_validation(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    held_out_path: str,
    out_dir: str,
    settings: CrossValidationSettings = CrossValidationSettings(),
) -> Snapshot:
    """Cross-validate on Parquet ratings and publish the best bias model and "shrinkage_errors".

    The shrinkage with the lowest cross-validation error is flagged as `chosen`, with ties going to
    the smallest value. Scoring jobs can load the "model" directory like any other bias model.
    """
    movies = read_table(spark, movies_path, "movies")

    def select_model(pending: PendingSnapshot) -> None:
        ratings = read_table(spark, ratings_path, "ratings")
        fold_col = validation.assign_fold(settings.n_folds, settings.seed)
        folds = validation.Blocks.of(ratings, movies, fold_col, settings.genres)
        errors_df = validation.cross_validation_errors(folds, settings.shrinkages)
        trials_df = pending.write(
            TRIALS_TABLE, errors_df.toDF("shrinkage", "n_train", "cv_rmse")
        )
        best_trial = trials_df.orderBy(
            F.round("cv_rmse", COMPARISON_DECIMALS), "shrinkage"
        ).first()
        folds.model(best_trial.shrinkage).save(pending)

    inputs = f"{file_fingerprint(spark, ratings_path, movies_path)} {settings}"
    model_snapshot = Store(spark, f"{out_dir}/model").publish(select_model, inputs)

    def write_report(pending: PendingSnapshot) -> None:
        model = BiasModel.load(model_snapshot)
        held_out_df = read_table(spark, held_out_path, "ratings")
        trials_df = model_snapshot.read(TRIALS_TABLE).withColumn(
            "chosen", F.col("shrinkage") == model.shrinkage
        )
        errors_df = validation.held_out_errors(
            model, held_out_df, movies, settings.shrinkages
        )
        report_df = trials_df.join(
            errors_df.withColumnRenamed("rmse", "holdout_rmse"), "shrinkage"
        )
        pending.write(SHRINKAGE_ERRORS_TABLE, report_df)

    inputs = f"{model_snapshot.identity} {file_fingerprint(spark, held_out_path)}"
    return Store(spark, f"{out_dir}/results").publish(write_report, inputs)
