"""Train the random forest on the full training split, save it, and score the held-out splits."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES
from halfstar.models.bias import BiasModel
from halfstar.models.features import RequestFeatures, bias_features
from halfstar.models.forest import (
    FINAL,
    FOREST_SEED,
    Forest,
    ForestSettings,
    prediction_errors,
    training_sample,
)
from halfstar.operators.sampling import hash_buckets, count_by_bucket
from halfstar.operators.sizing import fits_broadcast
from halfstar.operators.splits import SPLITS, TEST, TRAIN, VALIDATION, SplitSettings
from halfstar.plans.ingest import store_splits
from halfstar.session import run_in_parallel
from halfstar.sources.files import file_fingerprint
from halfstar.sources.scratch import (
    materialize,
    release,
    release_shuffles,
    scratch_scope,
)
from halfstar.sources.store import PendingSnapshot, Store, TableBuilders, Snapshot
from halfstar.sources.tables import read_table

FOREST_ERRORS = "forest_errors"
SAMPLING_TALLY = "sampling_tally"

# The `method` label published for the forest's result on each held-out split.
FOREST_METHODS = {TEST: "RF model Test Data", VALIDATION: "RF model Validation Data"}


def fit_models(
    ratings: DataFrame,
    movies: DataFrame,
    settings: ForestSettings = FINAL,
    genres: Sequence[str] = MAIN_GENRES,
) -> tuple[BiasModel, Forest]:
    """Fit the bias model, then train a forest on the bias features without sampling."""
    bias_model = BiasModel.fit(ratings, movies, genres)
    settings = settings.for_genres(genres)
    if not fits_broadcast(ratings):
        release_shuffles(ratings.sparkSession)
    with scratch_scope(ratings.sparkSession):
        features = bias_features(ratings, bias_model).select(
            "rating", *settings.features
        )
        train_df = materialize(features)
        return bias_model, Forest.fit(
            train_df, settings, when_binned=partial(release, train_df)
        )


def save_models(draft: PendingSnapshot, bias_model: BiasModel, forest: Forest) -> None:
    """Save a forest together with its bias model, as it is only valid with those bias tables."""
    run_in_parallel(
        draft.spark, partial(bias_model.save, draft), partial(forest.save, draft)
    )


def load_models(model: Snapshot) -> tuple[BiasModel, Forest]:
    """Load the bias model and forest written by `save_models`."""
    loaders = partial(BiasModel.load, model), partial(Forest.load, model)
    return tuple(run_in_parallel(model.spark, *loaders))


def predict_with_forest(
    pairs: DataFrame, movies: DataFrame, model: Snapshot
) -> DataFrame:
    """Add features and a saved forest's `prediction` to each user-movie pair.

    Biases default to zero for keys not seen in training.
    """
    bias_model, forest = load_models(model)
    return forest.predict(RequestFeatures.of(bias_model, movies).attach(pairs))


def write_features(
    draft: PendingSnapshot,
    get_split_ratings: Callable[[str], DataFrame],
    movies: DataFrame,
    genres: Sequence[str] = MAIN_GENRES,
) -> None:
    """Fit and save the bias model on the training split, and write features for every split.

    Hash buckets and bucket counts for the training features are computed once here and reused by
    every forest that samples them.
    """
    bias_model = BiasModel.fit(get_split_ratings(TRAIN), movies, genres)

    def build_features(split: str) -> DataFrame:
        df = bias_features(get_split_ratings(split), bias_model)
        return df.withColumns(hash_buckets(FOREST_SEED)) if split == TRAIN else df

    builders = {split: partial(build_features, split) for split in SPLITS}
    run_in_parallel(
        draft.spark, partial(bias_model.save, draft), partial(draft.write_all, builders)
    )
    draft.write(SAMPLING_TALLY, count_by_bucket(draft.read(TRAIN), FOREST_SEED))


def sample_features(features: Snapshot, fraction: float) -> DataFrame:
    """Return a stratified sample of the training features written by `write_features`."""
    return training_sample(
        features.read(TRAIN), fraction, features.read(SAMPLING_TALLY)
    )


def forest_tables(forest: Forest, predictions: DataFrame) -> TableBuilders:
    """Return builders for feature importances and the stored predictions' summary and error curve."""
    return {
        "forest_feature_importance": partial(
            forest.importance_table, predictions.sparkSession
        ),
        "forest_summary": partial(forest.summary_of_predictions, predictions),
        "forest_error_curve": partial(forest.error_curve, predictions),
    }


def forest_errors(test: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute the RMSE of the `mu` baseline, weighted additive model and forest for each split."""

    def compute_rmse(predictions: DataFrame, split: str) -> DataFrame:
        return prediction_errors(predictions).select(
            F.lit(FOREST_METHODS[split]).alias("method"),
            "n_rows",
            F.sqrt("baseline_mse").alias("baseline_rmse"),
            F.sqrt("additive_mse").alias("additive_rmse"),
            F.sqrt("mse").alias("rmse"),
        )

    return compute_rmse(test, TEST).union(compute_rmse(validation, VALIDATION))


def write_forest_results(
    draft: PendingSnapshot, forest: Forest, test: DataFrame, validation: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Score both splits' features, write the predictions and errors, and return the predictions."""
    test_predictions, validation_predictions = run_in_parallel(
        draft.spark,
        lambda: draft.write(f"{TEST}_predictions", forest.predict(test)),
        lambda: draft.write(f"{VALIDATION}_predictions", forest.predict(validation)),
    )
    draft.write(FOREST_ERRORS, forest_errors(test_predictions, validation_predictions))
    return test_predictions, validation_predictions


def score_held_out(draft: PendingSnapshot, model: Snapshot, splits: Snapshot) -> None:
    """Score the stored test and validation splits with a saved model and write the results."""
    bias_model, forest = load_models(model)
    test, validation = [
        bias_features(splits.read(name), bias_model) for name in FOREST_METHODS
    ]
    write_forest_results(draft, forest, test, validation)


def errors_by_split(results: Snapshot) -> DataFrame:
    """Read the stored errors, replacing each `method` label with its `split` name."""
    method_to_split = {method: split for split, method in FOREST_METHODS.items()}
    errors = results.read(FOREST_ERRORS).replace(method_to_split, subset="method")
    return errors.withColumnRenamed("method", "split")


def run_forest(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str,
    split: SplitSettings = SplitSettings(),
    settings: ForestSettings = FINAL,
) -> Snapshot:
    """Run the pipeline from Parquet ratings and movies to stored predictions and "forest_errors".

    The stages publish to "splits", "model" and "results" under `out_dir`. A rerun skips any stage
    that already completed with the same files and settings. Scoring reloads the model, so the
    errors describe the persisted version.
    """
    movies = read_table(spark, movies_path, "movies")
    split_fingerprint = f"{file_fingerprint(spark, ratings_path, movies_path)} {split}"
    ratings = read_table(spark, ratings_path, "ratings")
    splits = store_splits(ratings, f"{out_dir}/splits", split, split_fingerprint)

    def train(draft: PendingSnapshot) -> None:
        save_models(draft, *fit_models(splits.read(TRAIN), movies, settings))

    model = Store(spark, f"{out_dir}/model").publish(
        train, f"{splits.identity} {settings}"
    )
    score = partial(score_held_out, model=model, splits=splits)
    return Store(spark, f"{out_dir}/results").publish(score, model.identity)
