"""Joint estimation of movie and user biases.

Independently estimated biases are confounded: a movie may score well partly because lenient users
rated it. Fitting each side to the other's residuals removes the overlap, making the two additive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.alternating import rated_pairs, make_ridge_step
from halfstar.models.parcels import bias_sweep
from halfstar.sources.scratch import materialize, release

NUM_ITERATIONS = 10

# Biases below this magnitude are floating-point noise and are reported as 0.
NEGLIGIBLE_BIAS = 1e-9


def fit_joint_biases(ratings: DataFrame, sweeps: int = NUM_ITERATIONS) -> DataFrame:
    """Return `effect` ("movie" or "user"), `key_id`, `n` and `bias` after `sweeps` iterations.

    User biases start at 0. Each iteration refits all movies and then all users; `mu` stays fixed.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    with rated_pairs(ratings, numbers_per_key=1) as pairs:
        refit = make_ridge_step(pairs, penalties=[0.0], penalties_per_rating=[0.0])
        initial_aggs = F.sum("n").alias("n"), F.array(
            F.sum("excess") / F.sum("n")
        ).alias("profile")
        movies = materialize(pairs.rows.groupBy("movie_id").agg(*initial_aggs))
        with bias_sweep(pairs) as run_iteration:
            for iteration in range(2, sweeps + 1):
                # Only the last iteration needs to return counts and cover null movie ids.
                refitted = (
                    run_iteration(movies)
                    if iteration < sweeps
                    else refit(movies, "movie_id")
                )
                previous, movies = movies, materialize(refitted)
                release(previous)
        users = materialize(refit(movies, "user_id"))

    raw_bias = F.col("profile")[0]
    bias = F.when(F.abs(raw_bias) > NEGLIGIBLE_BIAS, raw_bias).otherwise(0.0)
    movies = movies.select(F.lit("movie"), "movie_id", "n", bias)
    users = users.select(F.lit("user"), "user_id", "n", bias)
    return movies.union(users).toDF("effect", "key_id", "n", "bias")
