"""Scoring coverage: which held-out ratings are excluded from error metrics, and why.

Errors are measured on rows with complete features. Those rows skew towards active users and known
movies, so a metric should be read together with the share of rows it covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.operators.joins import join_lookups
from halfstar.operators.prepare import genre_flags
from halfstar.sources.scratch import materialize

SCORED = "scored"


def scoring_status(
    ratings: DataFrame, movies: DataFrame, model: BiasModel
) -> DataFrame:
    """Add a `status` to every row: "scored", or the first reason the row gets no features."""
    catalogue = genre_flags(movies, model.genres)
    catalogue = catalogue.join(
        model.movie_totals.select("movie_id", "n"), "movie_id", "left"
    )
    movie_status = (
        F.when(F.col("movie_year").isNull(), "no_release_year")
        .when(F.col("n_main_genres") == 0, "no_main_genre")
        .when(F.col("n").isNull(), "unseen_movie")
        .otherwise(SCORED)
    )
    user_status = F.when(model.rated_every_genre, SCORED).otherwise(
        "user_lacks_a_genre"
    )
    lookups = {
        "movie_id": materialize(
            catalogue.select("movie_id", movie_status.alias("of_movie"))
        ),
        "user_id": model.users.select("user_id", user_status.alias("of_user")),
    }
    status = (
        F.when(F.col("rating").isNull(), "no_rating")
        .when(F.col("rated_at").isNull(), "no_time")
        .when(F.col("of_movie") == SCORED, F.coalesce("of_user", F.lit("unseen_user")))
        .otherwise(F.coalesce("of_movie", F.lit("uncatalogued_movie")))
    )
    return join_lookups(ratings, lookups).select(
        *ratings.columns, status.alias("status")
    )


def scoring_coverage(
    ratings: DataFrame, movies: DataFrame, model: BiasModel
) -> DataFrame:
    """Return the row count, mean rating and share of all rows for each observed status."""
    by_status = scoring_status(ratings, movies, model).groupBy("status")
    counts = materialize(
        by_status.agg(F.count("*").alias("n"), F.avg("rating").alias("avg_rating"))
    )
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())
