"""Random forest queries: train on the history's bias features and evaluate on the new ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numbers import round_to_step
from halfstar.models.bias import BiasModel
from halfstar.models.features import (
    ALL_FEATURES,
    VARYING_FEATURES,
    bias_features,
    leaked_features,
)
from halfstar.models.forest import (
    FINAL_FRACTION,
    PILOT,
    PILOT_FRACTION,
    Forest,
    training_sample,
)
from halfstar.models.tuning import choose_settings
from halfstar.operators.charts import actual_vs_predicted, star_histogram
from halfstar.operators.sizing import repartition_if_small
from halfstar.plans.forest_run import fit_models, predict_with_forest, save_models
from halfstar.queries import sql_parts as sql
from halfstar.queries.biases import HOLDOUT_COLUMNS
from halfstar.sources.files import file_fingerprint
from halfstar.sources.scratch import materialize, output_folder
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS, Tables


def _sampled_features(tables: Tables, fraction: float) -> tuple[BiasModel, DataFrame]:
    """Return the bias model and a training sample, computing features only for the sampled rows."""
    bias_model = BiasModel.fit(tables.ratings, tables.movies)
    eligible_ratings = bias_features(
        repartition_if_small(tables.ratings), bias_model
    ).select(*RATING_COLUMNS)
    return bias_model, bias_features(
        training_sample(eligible_ratings, fraction), bias_model
    )


def _held_out_features(tables: Tables, bias_model: BiasModel) -> DataFrame:
    return bias_features(repartition_if_small(tables.new_ratings), bias_model)


def forest_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% stratified sample of the training features, for a cheaper final forest."""
    _, sample = _sampled_features(Tables(spark, data_dir), FINAL_FRACTION)
    return sample.select(*RATING_COLUMNS, *VARYING_FEATURES)


FOREST_TRAINING_SAMPLE_SQL = f"""
WITH training AS MATERIALIZED ({sql.complete_features()})
SELECT user_id, movie_id, rating, rated_at, {sql.BIAS_FEATURE_COLUMNS}
FROM ({sql.marked_stratified_sample("training", seed=3)}) WHERE picked"""


def pilot_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine feature importances of a 300-tree pilot forest trained on a 0.2% sample."""
    _, sample = _sampled_features(Tables(spark, data_dir), PILOT_FRACTION)
    return Forest.fit(materialize(sample), PILOT).importance_table(spark)


def pilot_forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pilot forest's holdout error by number of trees."""
    tables = Tables(spark, data_dir)
    bias_model, sample = _sampled_features(tables, PILOT_FRACTION)
    return Forest.fit(materialize(sample), PILOT).error_curve(
        _held_out_features(tables, bias_model)
    )


def choose_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree count and features by training pilot forests until the error plateaus."""
    tables = Tables(spark, data_dir)
    bias_model, sample = _sampled_features(tables, PILOT_FRACTION)
    holdout_df = materialize(
        _held_out_features(tables, bias_model).select("rating", "mu", *ALL_FEATURES)
    )
    return choose_settings(materialize(sample), holdout_df).table(spark)


def forest_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the final forest; return its size, holdout error and explained variance."""
    tables = Tables(spark, data_dir)
    bias_model, forest = fit_models(tables.ratings, tables.movies)
    store = Store(spark, output_folder(spark, out_dir))
    store.publish(lambda draft: save_models(draft, bias_model, forest))
    return forest.summary(_held_out_features(tables, bias_model))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the final forest's eight features by importance."""
    tables = Tables(spark, data_dir)
    _, forest = fit_models(tables.ratings, tables.movies)
    return forest.importance_table(spark)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new ratings that have complete features with the final forest.

    Returns both the raw prediction and its value rounded to the nearest half star.
    """
    tables = Tables(spark, data_dir)
    bias_model, forest = fit_models(tables.ratings, tables.movies)
    rounded_prediction = round_to_step(F.col("prediction")).alias("rounded_prediction")
    scored = forest.predict(_held_out_features(tables, bias_model))
    return scored.select(*HOLDOUT_COLUMNS, "prediction", rounded_prediction)


def forest_predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the final forest and its predictions for all requests, including cold-start users."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, out_dir)
    fingerprint = file_fingerprint(spark, tables.path("ratings"), tables.path("movies"))
    model = Store(spark, f"{folder}/model").publish(
        lambda draft: save_models(draft, *fit_models(tables.ratings, tables.movies)),
        fingerprint,
    )
    scored = predict_with_forest(tables.score_requests, tables.movies, model)
    predictions = scored.select(
        "request_id", *RATING_KEY_COLUMNS, *VARYING_FEATURES, "prediction"
    )
    snapshot = Store(spark, f"{folder}/results").publish_table(
        "predictions", predictions
    )
    return snapshot.read("predictions")


def forest_prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram comparing the final forest's predictions with the actual ratings."""
    return star_histogram(forest_predictions(spark, data_dir))


def forest_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and final-forest predicted values for the first 200 new ratings by user."""
    return actual_vs_predicted(
        forest_predictions(spark, data_dir).drop("rounded_prediction")
    )


def forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final forest's holdout error by number of trees, to check that 50 are enough."""
    tables = Tables(spark, data_dir)
    bias_model, forest = fit_models(tables.ratings, tables.movies)
    return forest.error_curve(_held_out_features(tables, bias_model))


def forest_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much label leakage in the holdout features understates the final forest's error."""
    tables = Tables(spark, data_dir)
    bias_model, forest = fit_models(tables.ratings, tables.movies)
    leaked_df = leaked_features(
        tables.new_ratings, tables.movies, bias_model.scalars.mu
    )
    return forest.leakage_check(
        _held_out_features(tables, bias_model), leaked_df, "delivery_id"
    )
