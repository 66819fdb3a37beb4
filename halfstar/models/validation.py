"""Out-of-sample evaluation of the weighted model: yearly backtests and k-fold cross-validation.

Both split the training rows into *blocks* (years or folds) and predict each block from other blocks.
The model consists of additive totals, so it is never refitted per block. Totals are aggregated once
per movie or user and block, and a window over each key's few blocks sums either all earlier blocks
or all other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from halfstar.functions.dates import review_year
from halfstar.functions.genres import MAIN_GENRES, flag_name, slug
from halfstar.functions.metrics import rmse
from halfstar.models.additive import USER_WEIGHT
from halfstar.models.bias import BiasModel, shrunk_bias, usable_movies
from halfstar.operators.joins import join_lookups
from halfstar.operators.prepare import (
    join_movies,
    flag_count,
    genre_flags,
    filter_rated,
    filter_rated_and_dated,
)
from halfstar.operators.sizing import repartition_if_small
from halfstar.operators.totals import roll_up_totals, genre_sums, totals_by
from halfstar.sources.scratch import materialize, materialize_all
from halfstar.sources.tables import RATING_KEY_COLUMNS

NUM_FOLDS = 5
FOLD_SEED = 4

# Sums a column over a subset of the blocks in a window partition.
BlockAggregator = Callable[[str, WindowSpec], Column]


def assign_fold(n_folds: int = NUM_FOLDS, seed: int = FOLD_SEED) -> Column:
    """Assign a fold by hashing the user and movie, so that duplicate pairs land in the same fold."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *RATING_KEY_COLUMNS))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast(
        "int"
    )


def _sum_earlier_blocks(name: str, of_key: WindowSpec) -> Column:
    return F.sum(name).over(
        of_key.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_other_blocks(name: str, of_key: WindowSpec) -> Column:
    return F.sum(name).over(of_key) - F.coalesce(name, F.lit(0))


def _weighted_prediction(genres: Sequence[str], shrinkage: float = 0) -> Column:
    """Compute the weighted prediction from a row's `mu`, genre flags, and movie and user totals."""

    def bias_or_zero(prefix: str) -> Column:
        return F.coalesce(shrunk_bias(prefix, F.col("mu"), shrinkage), F.lit(0.0))

    genre_bias_sum = sum(
        (F.col(flag_name(genre)) * bias_or_zero(f"{slug(genre)}_") for genre in genres),
        F.lit(0),
    )
    genre_bias = F.coalesce(
        F.try_divide(genre_bias_sum, flag_count(genres)), F.lit(0.0)
    )
    return (
        F.col("mu")
        + bias_or_zero("movie_")
        + genre_bias
        + USER_WEIGHT * bias_or_zero("")
    )


def _rmse_by_shrinkage(
    df: DataFrame, genres: Sequence[str], shrinkages: Sequence[float]
) -> DataFrame:
    """Return `shrinkage`, `n_rows` and `rmse` for every shrinkage value, computed in a single pass."""
    metrics = [
        F.struct(
            F.lit(shrinkage).alias("shrinkage"),
            F.count("*").alias("n_rows"),
            rmse(F.col("rating"), _weighted_prediction(genres, shrinkage)).alias(
                "rmse"
            ),
        )
        for shrinkage in shrinkages
    ]
    return df.agg(F.array(*metrics).alias("errors")).select(F.inline("errors"))


@dataclass(frozen=True)
class Blocks:
    """Usable ratings labeled with their `block`, plus per-block movie and user totals."""

    genres: tuple[str, ...]
    rows: DataFrame
    movie_totals: DataFrame
    user_totals: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, movies: DataFrame, block: Column, genres: Sequence[str]
    ) -> "Blocks":
        """Split ratings by `block`, a low-cardinality integer such as a year. Null blocks are dropped."""
        columns = *RATING_KEY_COLUMNS, "rating", block.alias("block")
        dated_df = filter_rated_and_dated(repartition_if_small(ratings)).select(
            *columns
        )
        catalog_df = usable_movies(movies, genres)
        ratings_df = materialize(join_movies(dated_df, catalog_df, "inner")).dropna(
            subset="block"
        )
        movie_totals = totals_by(ratings_df, *catalog_df.columns, "block")
        user_totals = ratings_df.groupBy("user_id", "block").agg(*genre_sums(genres))
        return cls(
            tuple(genres), ratings_df, *materialize_all(movie_totals, user_totals)
        )

    def model(self, shrinkage: float = 0) -> BiasModel:
        """Build the model from the totals of all blocks, without rescanning the ratings."""
        movie_columns = self.movie_totals.drop("block", "n", "total").columns
        user_totals = roll_up_totals(
            self.user_totals, "user_id", columns=self._user_sums
        )
        movie_totals = roll_up_totals(self.movie_totals, *movie_columns)
        return BiasModel.from_totals(self.genres, movie_totals, user_totals, shrinkage)

    def seen_from_before(self) -> DataFrame:
        """Return every row with `n_train`, `mu` and the totals of all earlier blocks."""
        return self._with_totals(
            _sum_earlier_blocks, lambda other, current: other < current
        )

    def seen_from_outside(self) -> DataFrame:
        """Return every row with `n_train`, `mu` and the totals of all other blocks (out-of-fold)."""
        return self._with_totals(
            _sum_other_blocks, lambda other, current: other != current
        )

    @property
    def _user_sums(self) -> list[str]:
        return self.user_totals.drop("user_id", "block").columns

    def _with_totals(
        self, sum_blocks: BlockAggregator, is_train_block: Callable[[int, int], bool]
    ) -> DataFrame:
        movie_key = ("movie_id", "block")
        user_key = ("user_id", "is_anonymous", "block")
        placeholder_id = F.lit(0).cast(self.rows.schema["user_id"].dataType)
        # Ratings with a null user_id count as a single user, but null join keys never match.
        null_safe_user = {
            "user_id": F.coalesce("user_id", placeholder_id),
            "is_anonymous": F.isnull("user_id"),
        }

        def build_lookup(
            totals: DataFrame, key: tuple, sum_columns: Sequence[str], prefix: str
        ) -> DataFrame:
            window = Window.partitionBy(*key[:-1])
            columns = [
                sum_blocks(name, window).alias(prefix + name) for name in sum_columns
            ]
            return totals.select(*key, *columns).where(f"{prefix}n > 0")

        movie_lookup, user_lookup = materialize_all(
            build_lookup(self.movie_totals, movie_key, ("n", "total"), "movie_"),
            build_lookup(
                self.user_totals.withColumns(null_safe_user),
                user_key,
                self._user_sums,
                "",
            ),
        )
        lookups = {movie_key: movie_lookup, user_key: user_lookup}
        joined_df = join_lookups(
            self.rows.withColumns(null_safe_user), lookups, skewed=movie_key
        )
        original_user_id = F.when(~F.col("is_anonymous"), F.col("user_id"))
        joined_df = joined_df.withColumn("user_id", original_user_id).drop(
            "is_anonymous"
        )
        return joined_df.join(F.broadcast(self._overall_means(is_train_block)), "block")

    def _overall_means(self, is_train_block: Callable[[int, int], bool]) -> DataFrame:
        """Return `n_train` and `mu` with one row per block, regardless of the number of ratings."""
        block_totals = roll_up_totals(self.movie_totals, "block").collect()
        means = []
        for current, *_ in block_totals:
            train_totals = [
                (n, total)
                for other, n, total in block_totals
                if is_train_block(other, current)
            ]
            n, total = map(sum, zip((0, 0), *train_totals))
            means.append(
                {"block": current, "n_train": n, "mu": total / n if n else None}
            )
        schema = pa.schema(
            {"block": pa.int32(), "n_train": pa.int64(), "mu": pa.float64()}
        )
        return self.rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(means, schema)
        )


def yearly_backtest(
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = MAIN_GENRES,
    shrinkage: float = 0,
) -> DataFrame:
    """Evaluate each review year after the first using a model trained on all earlier years.

    Users and movies unseen in those years get zero bias, so every usable rating is predicted.
    `baseline_rmse` is the error of predicting the training mean `mu`. Undated ratings are dropped.
    """
    blocks = Blocks.of(ratings, movies, review_year(F.col("rated_at")), genres)
    test_df = blocks.seen_from_before().where("n_train > 0")
    rating_rmse = partial(rmse, F.col("rating"))
    scored_df = test_df.withColumn(
        "prediction", _weighted_prediction(genres, shrinkage)
    )
    return scored_df.groupBy(F.col("block").alias("review_year"), "n_train").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("n")).alias("n_unseen_user_rows"),
        F.count_if(F.isnull("movie_n")).alias("n_unseen_movie_rows"),
        F.avg("rating").alias("avg_rating"),
        F.avg("prediction").alias("avg_prediction"),
        rating_rmse(F.col("mu")).alias("baseline_rmse"),
        rating_rmse(F.col("prediction")).alias("rmse"),
    )


def cross_validation_errors(folds: Blocks, shrinkages: Sequence[float]) -> DataFrame:
    """Return the out-of-fold `rmse` over all `n_rows` for each `shrinkage`."""
    return _rmse_by_shrinkage(folds.seen_from_outside(), folds.genres, shrinkages)


def held_out_errors(
    model: BiasModel,
    holdout_df: DataFrame,
    movies: DataFrame,
    shrinkages: Sequence[float],
) -> DataFrame:
    """Return `rmse` per `shrinkage` on all rated holdout rows, including unseen users and movies."""
    movie_totals = model.movie_totals.selectExpr(
        "movie_id", "n AS movie_n", "total AS movie_total"
    )
    catalog_df = materialize(
        genre_flags(movies, model.genres).join(movie_totals, "movie_id", "left")
    )
    joined_df = join_lookups(
        filter_rated(holdout_df).select(*RATING_KEY_COLUMNS, "rating"),
        {"movie_id": catalog_df, "user_id": model.user_totals},
    )
    return _rmse_by_shrinkage(
        joined_df.withColumn("mu", model.mu), model.genres, shrinkages
    )
