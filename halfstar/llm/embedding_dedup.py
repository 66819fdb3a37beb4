"""Find near-duplicate embeddings with a pivot-permutation index and exact cosine verification.

Identical vectors are first deduplicated into one node. Posting lists are compared in tiles of
bounded size. Each tile returns per-node link counts and a spanning forest, never the pairs
themselves. All pairs in the core of a dense cluster of near-duplicates are known to be linked, so
they are counted without being compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import merge_roots, with_component_ids
from halfstar.llm.pivot_index import (
    CORE,
    IndexSettings,
    to_padded_matrix,
    count_shared_values,
    iter_row_chunks,
    normalize_rows,
)
from halfstar.llm.pivot_lists import build_postings, tile_postings
from halfstar.llm.tasks import map_groups, materialize_and_release
from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.98

# Above this candidate density in a tile, one matrix product is cheaper than per-pair dot products.
_DENSE_CANDIDATE_FRACTION = 1 / 32


def _is_comparable() -> Column:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return F.isnotnull("label") & is_valid_vector


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    halves = (
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("high", "low")
    )
    return F.struct(*halves).alias("content")


def _comparison_space_key() -> Column:
    """Return the blocking key: only vectors with the same label and dimension are compared."""
    return F.struct("label", F.size("embedding").alias("length")).alias("space")


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize one row, with a unique `node` id, per distinct label and comparable vector."""
    aggregates = F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    distinct_vectors = (
        embeddings.where(_is_comparable())
        .groupBy("label", "embedding")
        .agg(*aggregates)
    )
    node_id = F.monotonically_increasing_id().alias("node")
    nodes = distinct_vectors.select(
        node_id,
        _content_hash(),
        _comparison_space_key(),
        "embedding",
        "first_id",
        "copies",
    )
    return materialize_and_release(nodes).withColumn("hash", F.col("content.low"))


def _verify_candidates(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of candidate unit vector pairs with cosine similarity at least `threshold`."""
    if np.count_nonzero(candidates) > _DENSE_CANDIDATE_FRACTION * candidates.size:
        return candidates & (left @ right.T >= threshold)
    linked = np.zeros_like(candidates)
    for pairs in iter_row_chunks(np.argwhere(candidates), left.shape[1]):
        left_idx, right_idx = pairs.T
        linked[left_idx, right_idx] = (
            np.einsum("ij,ij->i", left[left_idx], right[right_idx]) >= threshold
        )
    return linked


def _link_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node `a` with its component root `b` and linked row count in this tile."""
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    other_block = tile["other_block"].to_numpy()
    left = np.flatnonzero(block <= other_block)
    right = np.flatnonzero(block >= other_block)
    prefixes = to_padded_matrix(tile["prefix"])
    earlier_lists = to_padded_matrix(tile["earlier"])
    unit_vectors = normalize_rows(to_padded_matrix(tile["embedding"]))
    right_vectors = unit_vectors[right]
    n_links = np.zeros_like(copies)
    roots = np.arange(len(node_ids))
    for rows in iter_row_chunks(left, len(right)):
        candidates = (
            count_shared_values(prefixes[rows], prefixes[right])
            >= tile["min_shared"][0].as_py()
        )
        # A pair that co-occurs in several posting lists is counted only in the first one.
        candidates &= (
            count_shared_values(earlier_lists[rows], earlier_lists[right]) == 0
        )
        if block[0] == other_block[0]:
            candidates &= rows[:, None] < right
        linked = _verify_candidates(
            unit_vectors[rows], right_vectors, candidates, threshold
        )
        has_links = linked.any(axis=1)
        rows, linked = rows[has_links], linked[has_links]
        n_links[rows] += np.einsum("ij,j->i", linked, copies[right])
        n_links[right] += np.einsum("ij,i->j", linked, copies[rows])
        roots = merge_roots(roots, rows, right, linked)
    return pa.table({"a": node_ids, "b": node_ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _link_in_tiles(
    postings: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    block_cols = "block", "other_block"
    tile_key = (
        "list",
        F.least(*block_cols).alias("first"),
        F.greatest(*block_cols).alias("second"),
    )
    link_tile = partial(_link_in_tile, threshold=threshold)
    tiles = tile_postings(postings, settings).groupBy(*tile_key)
    return map_groups(tiles, link_tile, "a bigint, b bigint, n_links bigint")


def _link_in_cores(postings: DataFrame) -> DataFrame:
    """Derive the links within cores from counts alone, in the same schema as `_link_in_tiles`.

    A core's vectors fall into a few groups, keyed by their `earlier` lists. Pairs from two groups
    that share an earlier list are counted in that list instead.
    """
    group_key = F.struct("list", "earlier").alias("kind")
    core_postings = postings.where(F.col("zone") == CORE).select(
        "node", "copies", group_key
    )
    group_counts = core_postings.groupBy("kind").agg(
        F.sum("copies").alias("n"), F.min("node").alias("b")
    )
    groups = materialize(group_counts).select("*", "kind.*")
    group_pairs = groups.select("kind", "list").join(groups.drop("kind"), "list")
    n_matches = F.sum(F.when(~F.arrays_overlap("kind.earlier", "earlier"), F.col("n")))
    totals = materialize(
        group_pairs.groupBy("kind").agg(n_matches.alias("n"), F.min("b").alias("b"))
    )
    n_links = F.expr("n - if(size(kind.earlier) = 0, copies, 0)").alias("n_links")
    links = join_lookups(core_postings, {"kind": totals}).select(
        F.col("node").alias("a"), "b", n_links
    )
    return links.where("n_links > 0")


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they have the same `label` and dimension, the index returns them as a
    candidate pair, and their double-precision cosine similarity is at least `threshold`.
    `component_id` is the minimum id in the row's connected component.

    Identical vectors are always linked, including in duplicate rows, which are all `kept` if their
    id is the minimum. Rows with a null label, or whose vector is null, empty, zero or has a null
    or non-finite element, are never linked. A null id is `kept` only if its component has no
    non-null id. Other columns are ignored, and empty input produces no rows.
    """
    nodes = deduplicate_vectors(embeddings)
    postings = build_postings(nodes, threshold, settings)
    all_links = _link_in_tiles(postings, threshold, settings).union(
        _link_in_cores(postings)
    )
    links = materialize_and_release(all_links)

    degrees = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    node_degrees = nodes.join(degrees, "node", "left").select(
        "node", "first_id", "content", n_links
    )
    components = with_component_ids(
        materialize(node_degrees.where("n_links > 0")), links
    )
    hashed_rows = embeddings.select(
        "vec_id", F.when(_is_comparable(), _content_hash()).alias("content")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookups(
        hashed_rows, {"content": materialize(components.drop("node", "first_id"))}
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _count_true_links(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = normalize_rows(to_padded_matrix(tile["embedding"]))
    is_query = tile["is_query"].to_numpy()
    return pa.table(
        {
            "n": [
                np.count_nonzero(
                    unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
                )
            ]
        }
    )


def estimate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    every: int = 50,
    block_rows: int = 2048,
) -> float | None:
    """Estimate the link recall of `groups`, the output of `group_similar_embeddings`.

    Rows whose id is divisible by `every` are sampled as queries and compared by brute force, block
    by block, with all rows of the same label. Returns None if the queries have no true links.
    """
    is_query = F.col("vec_id") % every == 0
    vectors = embeddings.where(_is_comparable()).select(
        "vec_id", "embedding", _comparison_space_key()
    )
    counts = F.count("*").alias("n_rows"), F.count_if(is_query).alias("n_queries")
    sizes = materialize(vectors.groupBy("space").agg(*counts).where("n_queries > 0"))
    vectors_with_sizes = join_lookups(vectors, {"space": sizes}, "inner")

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            F.ceil(F.col(f"n_{name}") / block_rows) for name in (side, other_side)
        )
        return df.select(
            *("space", "embedding", F.lit(side == "queries").alias("is_query")),
            F.pmod(F.xxhash64("vec_id"), n_blocks).alias(side),
            F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(other_side),
        )

    queries = replicate_to_tiles(vectors_with_sizes.where(is_query), "queries", "rows")
    combined = queries.unionByName(
        replicate_to_tiles(vectors_with_sizes, "rows", "queries")
    )
    tiles = combined.groupBy("space", "queries", "rows")
    match_counts = map_groups(
        tiles, partial(_count_true_links, threshold=threshold), "n bigint"
    )
    self_match_correction = sizes.select(-F.col("n_queries"))
    n_true = match_counts.union(self_match_correction).agg(F.sum("n")).first()[0]
    return (
        groups.where(is_query).agg(F.sum("n_links")).first()[0] / n_true
        if n_true
        else None
    )
