"""Jobs that persist the bias model, update it incrementally, and compare the additive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.additive import all_predictions, leaderboard
from halfstar.models.bias import BiasModel
from halfstar.models.features import bias_features
from halfstar.operators.prepare import union_by_name
from halfstar.operators.splits import SPLITS, TRAIN, SplitSettings, three_way_split
from halfstar.sources.files import resolve_load_id
from halfstar.sources.store import PendingSnapshot, Store, Snapshot

ERRORS_TABLE = "errors"


def store_bias_model(
    ratings: DataFrame, movies: DataFrame, model_dir: str, inputs: str | None = None
) -> Snapshot:
    """Fit the model and publish all its tables atomically, replacing any previous model.

    An existing model fitted on the same `inputs` is kept, including any later incremental loads.
    """
    store = Store(ratings.sparkSession, model_dir)
    return store.publish(
        lambda pending: BiasModel.fit(ratings, movies).save(pending), inputs
    )


def load_bias_model(spark: SparkSession, model_dir: str) -> BiasModel:
    """Load the latest complete model from `model_dir`."""
    return BiasModel.load(Store(spark, model_dir).latest())


def refresh_bias_model(
    new_ratings: DataFrame,
    movies: DataFrame,
    model_dir: str,
    load_id: str | None = None,
) -> Snapshot:
    """Update the stored model with a batch of ratings, without reading historical ratings.

    This is idempotent: a batch that was already applied, identified by `load_id` or otherwise by
    its content, is a no-op.
    """

    def apply_batch(pending: PendingSnapshot) -> None:
        BiasModel.load(pending).add(new_ratings, movies).save(pending)

    return Store(new_ratings.sparkSession, model_dir).update(
        apply_batch, resolve_load_id(new_ratings, load_id)
    )


def _write_predictions(pending: PendingSnapshot, model: BiasModel) -> None:
    """Score all stored splits in one pass, so the bias tables are joined only once."""
    table_names = [f"{split}_predictions" for split in SPLITS]
    split_dfs = [
        pending.read(split).withColumn("split", F.lit(index))
        for index, split in enumerate(SPLITS)
    ]
    scored_df = bias_features(union_by_name(*split_dfs), model).withColumns(
        all_predictions()
    )
    pending.route(
        scored_df.withColumn("split", F.lit(table_names)[F.col("split")]),
        "split",
        table_names,
    )


def compare_on_splits(
    ratings: DataFrame,
    movies: DataFrame,
    out_dir: str,
    settings: SplitSettings = SplitSettings(),
) -> Snapshot:
    """Split the ratings, fit on the training split, and evaluate the eight additive models on each.

    Publishes the splits, the bias tables, "<split>_predictions" with features, and "errors".
    """

    def write(pending: PendingSnapshot) -> None:
        pending.route(three_way_split(ratings, settings), "split", SPLITS)
        model = BiasModel.fit(pending.read(TRAIN), movies)
        model.save(pending)

        def evaluate_split(split: str) -> DataFrame:
            leaderboard_df = leaderboard(pending.read(f"{split}_predictions"))
            return leaderboard_df.select(
                F.lit(split).alias("split"), "method", "n_rows", "rmse"
            )

        _write_predictions(pending, model)
        pending.write(ERRORS_TABLE, union_by_name(*map(evaluate_split, SPLITS)))

    return Store(ratings.sparkSession, out_dir).publish(write)
