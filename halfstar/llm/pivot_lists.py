"""Build the inverted lists of the pivot-permutation index and partition them into tiles.

All vectors with the same label and dimension start in one list. Each level of the build fits a
`Split` on a sample of every oversized list, one task per list, and applies it to that list's
chunks. Lists that are still oversized get their own pivots at the next level. No data is collected
to the driver.

A posting holds a vector's `node`, `copies` and `embedding`, its `list` and `zone`, its `prefix` and
`min_shared`, and the keys of the `earlier` lists that take precedence when counting its pairs.
`is_last` is true if the list belongs to a ball or could not be split.
"""

import pickle
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import build_list_array, splitmix64_hash
from halfstar.llm.pivot_index import (
    CORE,
    GUEST,
    MEMBER,
    MIN_PIVOTS,
    TRIAL_ROWS,
    ZONES,
    IndexSettings,
    Split,
    to_padded_matrix,
    iter_row_chunks,
    normalize_rows,
)
from halfstar.llm.tasks import map_groups, materialize_and_release
from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize

# Typical number of lists per vector, used to choose the number of pivots.
TYPICAL_POSTINGS = 4

# Chunk size scales with the number of pivots, because the pivots are replicated to every chunk.
CHUNK_ROWS_PER_PIVOT = 4

# Every pair must be verified in a list that pivots could not split, so its tiles start out smaller.
DENSE_TILE_FRACTION = 1 / 8

# Each vector is shuffled once per block of its list. Past this block count, blocks therefore grow
# in size rather than in number, until they reach the per-task limit on vector components.
SMALL_BLOCK_COUNT = 8
MAX_BLOCK_COMPONENTS = 1 << 21

_VECTOR_COLUMNS = ["node", "copies", "hash", "embedding"]
_POSTING_FIELDS = (
    "prefix array<int>, min_shared int, is_last boolean, keys array<bigint>"
)
_BALLS_FIELD = "balls array<struct<key bigint, zone bigint>>"


def _fit_split(sample: pa.Table, threshold: float, settings: IndexSettings) -> pa.Table:
    sample = sample.sort_by("draw")
    unit_vectors = normalize_rows(to_padded_matrix(sample["embedding"]))
    history = sample["history"].to_numpy()
    sizes = (sample[name][0].as_py() for name in ("n_rows", "n_pivots"))
    pickled_split = pickle.dumps(
        Split.fit(unit_vectors, history, *sizes, threshold, settings)
    )
    return (
        sample.select(["list", "n_chunks"])
        .slice(0, 1)
        .append_column("split", [[pickled_split]])
    )


def _build_slice_postings(rows: pa.Table, split: Split, parent_key: int) -> pa.Table:
    def derive_list_keys(slots: np.ndarray) -> np.ndarray:
        return (
            splitmix64_hash(splitmix64_hash(slots) + parent_key)
            & np.iinfo(np.int64).max
        )

    unit_vectors = normalize_rows(to_padded_matrix(rows["embedding"]))
    row_indices = np.arange(len(rows))
    ball_rows, ball_indices, zones = split.balls.post(
        unit_vectors, rows["history"].to_numpy()
    )
    ball_postings = pa.StructArray.from_arrays(
        [derive_list_keys(~ball_indices), zones], ["key", "zone"]
    )
    prefixes = split.pivots.prefixes(unit_vectors)
    n_posted = split.pivots.n_posted
    unclustered_rows = row_indices[~split.balls.hold(unit_vectors)]
    keys = derive_list_keys(np.sort(prefixes[unclustered_rows, :n_posted]) + 1)
    prefix_rows = row_indices.repeat(prefixes.shape[1])
    columns = {name: rows[name] for name in (*_VECTOR_COLUMNS, "list", "earlier")} | {
        "prefix": build_list_array(
            prefix_rows, prefixes.ravel().astype(np.int32), len(rows)
        ),
        "min_shared": np.full(len(rows), split.pivots.min_shared, np.int32),
        "is_last": np.full(len(rows), split.is_last),
        "keys": build_list_array(
            unclustered_rows.repeat(n_posted), keys.ravel(), len(rows)
        ),
        "balls": build_list_array(ball_rows, ball_postings, len(rows)),
    }
    return pa.table(columns)


def _build_chunk_postings(chunk: pa.Table, fitted: pa.Table) -> pa.Table:
    if not len(chunk):
        return pa.table({})
    split = pickle.loads(fitted["split"][0].as_py())
    parent_key = chunk["list"][0]["key"].as_py()
    slices = iter_row_chunks(np.arange(len(chunk)), len(split.balls.radii))
    return pa.concat_tables(
        _build_slice_postings(chunk.take(indices), split, parent_key)
        for indices in slices
    )


def _find_oversized_lists(
    postings: DataFrame, limit: int, settings: IndexSettings
) -> DataFrame:
    """Return each `list` with more than `limit` rows, with its row, pivot and chunk counts."""
    n_rows = F.count("*")
    target_pivots = F.greatest(
        F.ceil(n_rows * TYPICAL_POSTINGS / settings.list_rows), F.lit(MIN_PIVOTS)
    )
    n_pivots = F.least(target_pivots, F.lit(settings.max_pivots))
    list_sizes = postings.groupBy("list").agg(
        n_rows.alias("n_rows"),
        n_pivots.alias("n_pivots"),
        F.ceil(n_rows / n_pivots / CHUNK_ROWS_PER_PIVOT).alias("n_chunks"),
    )
    return materialize(list_sizes.where(F.col("n_rows") > limit))


def _split_lists(
    members: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Split oversized lists and return the replacement postings.

    Each vector is materialized once, before being exploded into its new postings.
    """
    members = members.withColumns(
        {"draw": F.xxhash64("hash", "list"), "history": F.xxhash64("earlier")}
    )
    sample = members.where(F.pmod("draw", "n_rows") < F.col("n_pivots") + TRIAL_ROWS)
    fit_fn = partial(_fit_split, threshold=threshold, settings=settings)
    fitted_schema = f"{members.select('list', 'n_chunks').schema.toDDL()}, split binary"
    # Materialize: a recomputed fit might round differently, and all chunks must use the same split.
    fitted = materialize_and_release(
        map_groups(sample.groupBy("list"), fit_fn, fitted_schema)
    )

    chunk_id = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk")
    splits = fitted.select("list", chunk_id, "split").groupBy("list", "chunk")
    chunks = members.withColumn("chunk", F.pmod("hash", "n_chunks")).groupBy(
        "list", "chunk"
    )
    schema = f"{members.select(*_VECTOR_COLUMNS, 'list', 'earlier').schema.toDDL()}, {_POSTING_FIELDS}, {_BALLS_FIELD}"
    assignments = materialize_and_release(
        chunks.cogroup(splits).applyInArrow(_build_chunk_postings, schema)
    )

    def columns_with_list_key(key: Column) -> list:
        return [*_VECTOR_COLUMNS, F.col("list").withField("key", key).alias("list")]

    pivot_postings = assignments.select(
        "*", F.posexplode("keys").alias("index", "key")
    ).select(
        *columns_with_list_key(F.col("key")),
        F.lit(MEMBER).alias("zone"),
        F.concat("earlier", F.slice("keys", 1, F.col("index"))).alias("earlier"),
        *("prefix", "min_shared", "is_last"),
    )
    ball_postings = assignments.select("*", F.inline("balls")).select(
        *columns_with_list_key(F.col("key")),
        "zone",
        "earlier",
        F.slice("prefix", 1, 0),
        F.lit(0),
        F.lit(True),
    )
    return pivot_postings.union(ball_postings)


def build_postings(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Build the index postings for `nodes`.

    `nodes` must be materialized and have `node`, `copies`, `hash`, `embedding` and `space` columns.
    """
    root_list = F.struct("space", F.lit(0).cast("bigint").alias("key")).alias("list")
    postings = nodes.select(
        *_VECTOR_COLUMNS, root_list, F.lit([]).cast("array<bigint>").alias("earlier")
    )
    oversized_lists = _find_oversized_lists(postings, 1, settings)
    completed_levels = []
    while True:
        members = join_lookups(postings, {"list": oversized_lists}, "inner")
        postings = _split_lists(members, threshold, settings)
        oversized_lists = _find_oversized_lists(
            postings.where("NOT is_last"), settings.split_rows, settings
        )
        if oversized_lists.isEmpty():
            return reduce(DataFrame.union, completed_levels, postings)
        completed_levels.append(
            join_lookups(postings, {"list": oversized_lists}, "left_anti")
        )


def tile_postings(postings: DataFrame, settings: IndexSettings) -> DataFrame:
    """Assign each posting a `block` and replicate it for every `other_block` to compare it with.

    Blocks within a list are numbered in zone order. Core and guest postings skip the blocks of
    their own zone, so a core with no members or guests around it is not shuffled at all.
    """

    def count_blocks(zone: int) -> Column:
        n_rows = F.count_if(F.col("zone") == zone)
        min_blocks_for_memory = F.ceil(
            n_rows * F.col("list.space.length") / MAX_BLOCK_COMPONENTS
        )
        rows_per_block = settings.tile_rows * F.when(
            F.max("is_last"), DENSE_TILE_FRACTION
        ).otherwise(1)
        return F.greatest(
            F.least(F.ceil(n_rows / rows_per_block), F.lit(SMALL_BLOCK_COUNT)),
            min_blocks_for_memory,
        )

    default_layout = F.lit([int(zone == MEMBER) for zone in ZONES]).cast(
        "array<bigint>"
    )
    layouts = postings.groupBy("list").agg(
        F.array(*map(count_blocks, ZONES)).alias("blocks")
    )
    non_default_layouts = materialize(layouts.where(F.col("blocks") != default_layout))

    zone = F.col("zone").cast("int")
    block_counts = F.coalesce("blocks", default_layout)
    zone_offsets = [
        sum((block_counts[prior_zone] for prior_zone in ZONES[:n]), F.lit(0))
        for n in range(4)
    ]
    start = F.when(zone == CORE, zone_offsets[MEMBER]).otherwise(0)
    end = F.when(zone == GUEST, zone_offsets[GUEST]).otherwise(zone_offsets[-1])
    return join_lookups(postings, {"list": non_default_layouts}).select(
        *postings.drop("hash", "zone", "is_last").columns,
        (F.array(*zone_offsets)[zone] + F.pmod("hash", block_counts[zone])).alias(
            "block"
        ),
        F.explode(F.when(start < end, F.sequence(start, end - 1))).alias("other_block"),
    )
