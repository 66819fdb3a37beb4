"""Bias-only iterations that shuffle one value per block and movie in each direction, without ids.

Movies are partitioned into shards, as users are into blocks. A block and a shard exchange a
message: an array with one value for each movie they share, ordered by movie id. The shards receive
those ids once and cache them for all iterations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.alternating import RatingBlocks
from halfstar.sources.scratch import materialize, release
from halfstar.sources.tables import RATING_KEY_COLUMNS

FACTOR_MESSAGE_SCHEMA = "block int, shard int, values array<double>"


@contextmanager
def bias_sweep(pairs: RatingBlocks) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that updates the movies' bias-only `profile` by one iteration.

    It fits user biases to the movie biases, then refits the movies to those users. Pairs with a
    null id are dropped, since they do not affect later iterations.
    """
    shard = F.pmod(F.xxhash64("movie_id"), pairs.n_blocks).cast("int").alias("shard")
    ratings = pairs.rows.dropna(subset=RATING_KEY_COLUMNS).select("*", shard)
    id_type = dict(ratings.dtypes)["movie_id"]

    def count_by_movie(block: pa.Table) -> pa.Table:
        keys = ["block", "shard", "movie_id"]
        counts = block.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return counts.sort_by([(key, "ascending") for key in keys[1:]])

    def pack_messages(movies: pa.Table, **columns: pa.Array) -> pa.Table:
        _, starts = np.unique(movies["shard"].to_numpy(), return_index=True)
        messages = movies.select(["block", "shard"]).take(starts)
        offsets = np.append(starts, len(movies))
        for name, values in columns.items():
            messages = messages.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        return messages

    def build_routes(block: pa.Table) -> pa.Table:
        movies = count_by_movie(block)
        ids, counts = (movies[name].combine_chunks() for name in ("movie_id", "n_sum"))
        return pack_messages(movies, ids=ids, counts=counts)

    def send_biases(routes: pa.Table, movies: pa.Table) -> pa.Table:
        indices = pc.index_in(pc.list_flatten(routes["ids"]), movies["movie_id"])
        offsets = np.append(0, pc.list_value_length(routes["ids"]).to_numpy().cumsum())
        biases = pa.ListArray.from_arrays(
            offsets, movies["bias"].take(indices).combine_chunks()
        )
        return routes.select(["block", "shard"]).append_column("values", biases)

    def send_residuals(block: pa.Table, messages: pa.Table) -> pa.Table:
        movies = count_by_movie(block)
        movie_idx = pc.index_in(block["movie_id"], movies["movie_id"]).to_numpy()
        user_idx = (
            block["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        n = block["n"].to_numpy()
        excess = block["excess"].to_numpy()
        movie_bias = pc.list_flatten(messages.sort_by("shard")["values"]).to_numpy()
        user_bias = np.bincount(
            user_idx, excess - n * movie_bias[movie_idx]
        ) / np.bincount(user_idx, n)
        return pack_messages(
            movies,
            values=pa.array(np.bincount(movie_idx, excess - n * user_bias[user_idx])),
        )

    def refit_movies(routes: pa.Table, messages: pa.Table) -> pa.Table:
        routes, messages = routes.sort_by("block"), messages.sort_by("block")
        movies = pc.list_flatten(routes["ids"]).combine_chunks().dictionary_encode()
        n, total = (
            np.bincount(movies.indices.to_numpy(), pc.list_flatten(column).to_numpy())
            for column in (routes["counts"], messages["values"])
        )
        return pa.table({"movie_id": movies.dictionary, "bias": total / n})

    def apply_cogrouped(
        cached: DataFrame, incoming: DataFrame, key: str, func: Callable, schema: str
    ) -> DataFrame:
        shuffled = incoming.repartitionById(pairs.n_blocks, key).groupBy(key)
        return cached.groupBy(key).cogroup(shuffled).applyInArrow(func, schema)

    def run_iteration(movies: DataFrame) -> DataFrame:
        biases = movies.select(shard, "movie_id", F.col("profile")[0].alias("bias"))
        bias_messages = apply_cogrouped(
            shards, biases, "shard", send_biases, FACTOR_MESSAGE_SCHEMA
        )
        residuals = apply_cogrouped(
            ratings, bias_messages, "block", send_residuals, FACTOR_MESSAGE_SCHEMA
        )
        refitted = apply_cogrouped(
            shards, residuals, "shard", refit_movies, f"movie_id {id_type}, bias double"
        )
        return refitted.select("movie_id", F.array("bias").alias("profile"))

    routing_schema = f"block int, shard int, ids array<{id_type}>, counts array<bigint>"
    routing_table = materialize(
        ratings.groupBy("block").applyInArrow(build_routes, routing_schema)
    )
    shards = routing_table.repartitionById(
        pairs.n_blocks, "shard"
    ).sortWithinPartitions("shard")
    try:
        # Spark's planner uses a cached DataFrame's partitioning only once the cache is populated.
        shards.persist().count()
        yield run_iteration
    finally:
        shards.unpersist()
        release(routing_table)
