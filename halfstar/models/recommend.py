"""Each user's best unrated movies under the weighted additive model, without scoring all pairs.

A prediction is the movie's bias plus a term that depends only on the user and on the movie's
*shelf*, its combination of the model's genres. So all users rank the movies of one shelf alike, and
a user's best lie among the first few of each shelf, plus one more for every movie that the user has
rated there. The work grows with users and ratings, not with users times movies.

Nearly all users are served from the *fronts*, a fixed number of each shelf's first movies, which
are scored where the user's row lies. Only those who have used up a front have candidates shuffled.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import flag_name
from halfstar.models.additive import USER_WEIGHT, weighted_prediction
from halfstar.models.bias import BiasModel, genre_bias_name
from halfstar.operators.joins import join_lookups, keep_known_keys
from halfstar.operators.ranking import top_k_per_group, with_row_number
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_KEY_COLUMNS

LIST_LENGTH = 10

# The bias of a movie with fewer ratings is too uncertain to recommend it by.
MIN_RATINGS = 10

# Predictions that agree to this many decimals tie, and the lower movie id comes first.
DECIMALS = 9

# A shelf's front has so many movies more than a list, to stand in for those that a user has rated.
SPARE_MOVIES = 22
SCORES_PER_STEP = 200_000


def _bucket_candidates(model: BiasModel, min_ratings: int) -> DataFrame:
    """The candidates with their `shelf`, numbered by `slot` shelf after shelf, best first.

    A movie with a slightly lower bias may tie after rounding and win by its id. `reach` is the slot
    of the last such rival, or else the movie's own.
    """
    shelf = sum(
        F.col(flag_name(genre)) * 2**bit for bit, genre in enumerate(model.genres)
    )
    known = model.movies.where(F.col("n") >= min_ratings)
    movies = known.select("movie_id", "movie_bias", shelf.alias("shelf"))
    placed = with_row_number(movies, ["shelf", F.desc("movie_bias"), "movie_id"])

    margin = 2 * 10.0**-DECIMALS
    levels = placed.groupBy("shelf", "movie_bias").agg(F.max("place").alias("last"))
    cell = F.floor(F.col("movie_bias") / margin)
    upper = levels.select(
        "shelf", "movie_bias", F.explode(F.array(cell, cell - 1)).alias("cell")
    )
    lower = levels.select(
        "shelf", cell.alias("cell"), F.col("movie_bias").alias("rival"), "last"
    )
    rivals = upper.join(lower, ["shelf", "cell"]).where("rival < movie_bias")
    reaches = rivals.groupBy("shelf", "movie_bias").agg(F.max("last").alias("reach"))
    shelved = placed.join(reaches, ["shelf", "movie_bias"], "left")
    shelved = shelved.withColumnRenamed("place", "slot")
    return materialize(shelved.withColumn("reach", F.coalesce("reach", "slot")))


def _mean_genre_bias(shelf: int, genres: Sequence[str]) -> Column:
    """The mean of a user's biases in the genres of a shelf, an unrated genre counting as 0."""
    own = [
        genre_bias_name(genre) for bit, genre in enumerate(genres) if shelf >> bit & 1
    ]
    return sum(F.coalesce(name, F.lit(0.0)) for name in own) / len(own)


def _top_k_from_shortlist(
    model: BiasModel, users: DataFrame, fronts: pa.Table, k: int
) -> DataFrame:
    """The users' best among `fronts`, which is sorted by id, without the indices in `seen`."""
    shelves, shelf_index = np.unique(fronts["shelf"], return_inverse=True)
    movie_ids = fronts["movie_id"].combine_chunks()
    movie_means = model.scalars.mu + fronts["movie_bias"].to_numpy()
    step = ceil(SCORES_PER_STEP / len(fronts))

    def best_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        by_shelf = batch["by_shelf"].flatten().to_numpy().reshape(len(batch), -1)
        predictions = movie_means + by_shelf.take(shelf_index, axis=1)
        predictions += USER_WEIGHT * batch["user_bias"].to_numpy()[:, None]
        rounded = np.trunc(predictions * 10**DECIMALS + np.copysign(0.5, predictions))
        rounded[batch["seen"].value_parent_indices(), batch["seen"].flatten()] = -np.inf
        everyone = np.arange(len(batch))
        best = np.empty((len(batch), min(k, len(fronts))), int)
        for column in best.T:
            # Of equal values the first is taken, which has the lowest id.
            top = rounded.argmax(axis=1)
            column[:] = np.where(rounded[everyone, top] > -np.inf, top, -1)
            rounded[everyone, top] = -np.inf
        user, place = np.nonzero(best >= 0)
        return pa.record_batch(
            {
                "user_id": batch["user_id"].take(user),
                "place": (place + 1).astype(np.int32),
                "movie_id": movie_ids.take(best[user, place]),
                "prediction": predictions[user, best[user, place]],
            }
        )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                best_of(batch.slice(start, step))
                for start in range(0, len(batch), step)
            )

    by_shelf = F.array(
        *[_mean_genre_bias(shelf, model.genres) for shelf in shelves]
    ).alias("by_shelf")
    user_type = dict(users.dtypes)["user_id"]
    movie_type = dict(model.movies.dtypes)["movie_id"]
    schema = f"user_id {user_type}, place int, movie_id {movie_type}, prediction double"
    return users.select("user_id", "user_bias", by_shelf, "seen").mapInArrow(
        choose, schema
    )


def _top_k_from_buckets(
    model: BiasModel,
    users: DataFrame,
    ratings: DataFrame,
    shelved: DataFrame,
    bounds: Sequence[tuple[int, int, int]],
    k: int,
) -> DataFrame:
    """The users' best movies, by joins that reach as far into each shelf as it takes."""
    shelf_of = {"movie_id": shelved.select("movie_id", "shelf")}
    seen = materialize(
        join_lookups(ratings.select(*RATING_KEY_COLUMNS), shelf_of, "inner").distinct()
    )
    counts = [
        F.count_if(F.col("shelf") == shelf).alias(f"seen_{shelf}")
        for shelf, _, _ in bounds
    ]
    users = users.join(seen.groupBy("user_id").agg(*counts), "user_id", "left")

    def front_of(shelf: int, first: int, last: int) -> Column:
        needed = first + k - 1 + F.coalesce(f"seen_{shelf}", F.lit(0))
        return F.struct(
            F.lit(first).cast("bigint").alias("first_slot"),
            F.least(needed, F.lit(last)).alias("slot"),
            _mean_genre_bias(shelf, model.genres).alias("genre_bias"),
        )

    per_shelf = F.inline(F.array(*[front_of(*shelf) for shelf in bounds]))
    fronts = users.select("user_id", "user_bias", per_shelf)
    reaching = join_lookups(fronts, {"slot": shelved.select("slot", "reach")}, "inner")
    slots = reaching.withColumn("slot", F.explode(F.sequence("first_slot", "reach")))
    movie_at = {"slot": shelved.select("slot", "movie_id", "movie_bias")}
    unseen = join_lookups(slots, movie_at, "inner").join(
        seen, list(RATING_KEY_COLUMNS), "left_anti"
    )
    prediction = weighted_prediction().alias("prediction")
    scored = unseen.withColumn("mu", model.mu).select(*RATING_KEY_COLUMNS, prediction)
    order = F.round("prediction", DECIMALS).desc(), "movie_id"
    best = top_k_per_group(scored, "user_id", order, k)
    return best.select("user_id", "place", "movie_id", "prediction")


def recommend(
    model: BiasModel,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """`user_id`, `place`, `movie_id` and `prediction` of up to `k` movies per user of the model.

    A movie is left out for a user who has any row for it in `ratings`, even one without stars.
    """
    shelved = _bucket_candidates(model, min_ratings)
    # There is one shelf per combination of the model's few genres at most.
    bounds = shelved.groupBy("shelf").agg(F.min("slot"), F.max("slot")).collect()
    if not bounds or k < 1:
        return _top_k_from_buckets(model, model.users, ratings, shelved, [(1, 1, 1)], k)
    ends = {shelf: first + k + SPARE_MOVIES - 1 for shelf, first, _ in bounds}
    end = F.coalesce(
        *[F.when(F.col("shelf") == shelf, slot) for shelf, slot in ends.items()]
    )
    fronts = shelved.where(F.col("slot") <= end).toArrow().sort_by("movie_id")

    def spare(shelf: int, first: int, last: int) -> int:
        """How many of a front a user may have rated before a movie behind it could be listed."""
        if last <= ends[shelf]:
            return last - first + 1
        own = [movie for movie in fronts.to_pylist() if movie["shelf"] == shelf]
        contested = [movie["slot"] for movie in own if movie["reach"] > ends[shelf]]
        return min(contested, default=ends[shelf] + 1) - first - k

    spares = {shelf[0]: spare(*shelf) for shelf in bounds}
    numbered = fronts.append_column("index", pa.array(range(len(fronts)), pa.int32()))
    in_front = ratings.select(*RATING_KEY_COLUMNS).join(
        F.broadcast(ratings.sparkSession.createDataFrame(numbered)), "movie_id"
    )
    exceeded = [F.count_if(F.col("shelf") == shelf) > n for shelf, n in spares.items()]
    seen = (
        in_front.select("user_id", "shelf", "index")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.collect_list("index").alias("seen"),
            F.array_max(F.array(*exceeded)).alias("used_up"),
        )
    )
    users = model.users.join(materialize(seen), "user_id", "left")
    used_up = F.col("used_up").eqNullSafe(True) | F.lit(min(spares.values()) < 0)
    lists = _top_k_from_shortlist(model, users.where(~used_up), fronts, k)
    others = materialize(users.where(used_up).drop("seen"))
    if others.isEmpty():
        return lists
    theirs = keep_known_keys(ratings.select(*RATING_KEY_COLUMNS), others, ["user_id"])
    return lists.union(
        _top_k_from_buckets(model, others, materialize(theirs), shelved, bounds, k)
    )
