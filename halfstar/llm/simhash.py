"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed by a family of bit masks such that any `radius` bits are ignored by at
least one mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). Every pair within
that Hamming distance therefore shares a bucket, and the result is exact. Identical fingerprints are
deduplicated first. Oversized buckets are split recursively on their unmasked bits until all
buckets are within the size limit.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.llm.arrays import is_run_start
from halfstar.llm.components import build_spanning_forest, with_component_ids
from halfstar.llm.tables import document_key, sanitize_text
from halfstar.llm.tasks import Batches, map_batches, make_text_udf, rebatch_by_group
from halfstar.operators.joins import join_lookups
from halfstar.operators.sizing import fits_hash_join
from halfstar.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42

# Maximum number of distinct fingerprints to compare pairwise.
MAX_BUCKET_SIZE = 128

_HASHES_PER_CHUNK = 1 << 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    windows = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    shingles = map(b" ".join, windows)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words hashes to 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        packed = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(packed), np.int64))

    return make_text_udf(spark, fingerprint_block, "bigint")(text)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending `base_mask`; some mask omits any `radius` free bits.

    Each free bit is assigned a non-zero vector of `radius + 1` bits. Each mask also corresponds to
    such a vector, and includes the bits whose dot product with it is odd. Coverage holds because
    any `radius` vectors have a non-zero vector orthogonal to them all. Unit vectors are assigned
    first so that every mask gains at least one bit.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [1 << bit for bit in range(63)] + [-1 << 63]
    free_bits = [value for value in bit_values if not base_mask & value]
    assignments = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(free_bits)
    ]
    return [
        base_mask
        + sum(
            value
            for value, assigned in assignments
            if (assigned & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield (`node`, `mask`, `bits`) rows for each covering level, excluding oversized buckets."""
    pending, masks = nodes.select("node", F.lit(0).cast("bigint").alias("mask")), [0]
    while masks:
        families = [
            F.lit(build_covering_masks(radius, mask)).cast("array<bigint>")
            for mask in masks
        ]
        child_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"), F.array(*families)
        )
        masked = pending.select(
            "node", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        rows = masked.select(
            "node", F.expr("struct(mask, node & mask AS bits)").alias("bucket")
        )
        oversized = materialize(
            rows.groupBy("bucket").count().where(F.col("count") > bucket_limit)
        )
        # Safe to collect: the radius determines the mask family, which bounds the number of masks.
        masks = [
            row.mask for row in oversized.select("bucket.mask").distinct().collect()
        ]
        if masks:
            with_counts = join_lookups(rows, {"bucket": oversized})
            pending = materialize(with_counts.dropna().select("node", "bucket.mask"))
            rows = with_counts.where(F.isnull("count"))
        yield rows.select("node", "bucket.*")


def _link_within_buckets(batches: Batches, radius: int) -> Batches:
    for batch in rebatch_by_group(batches, ["mask", "bits"]):
        node, mask, bits = (column.to_numpy() for column in batch.columns)
        same_bucket = np.append(~is_run_start(mask, bits), False)
        rows, lag, edges = np.arange(len(node)), 0, []
        while len(rows):
            lag += 1
            rows = rows[same_bucket[rows + lag]]
            matches = rows[
                np.bitwise_count((node[rows] ^ node[rows + lag]).view(np.uint64))
                <= radius
            ]
            edges.append([node[matches], node[matches + lag]])
        yield pa.record_batch(
            list(build_spanning_forest(*np.concatenate(edges, axis=1))), ["a", "b"]
        )


def link_fingerprints(
    nodes: DataFrame, radius: int = RADIUS, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct values of `node`.

    The edges give the same connected components as linking every pair within `radius`.
    """
    if bucket_limit < 2 << radius:
        raise ValueError(
            f"Radius {radius} needs a bucket limit of {2 << radius} or more"
        )
    members = reduce(
        DataFrame.union, _build_bounded_buckets(nodes, radius, bucket_limit)
    )
    buckets = members.repartition("mask", "bits").sortWithinPartitions("bits", "mask")
    return map_batches(
        buckets, partial(_link_within_buckets, radius=radius), "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key (`document`), fingerprint (`node`) and canonical key (`leader`)."""
    node = fingerprint(docs.sparkSession, sanitize_text(), shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(document_key("text").alias("document"), node)
    )
    nulls_last = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    aggregates = F.min(nulls_last).alias("first_id"), F.count("*").alias("copies")
    nodes = materialize(fingerprints.groupBy("node").agg(*aggregates))
    components = with_component_ids(nodes, link_fingerprints(nodes, radius))
    duplicates = components.where("copies > 1 OR component_id != first_id")
    canonical = materialize(
        duplicates.select("node", F.col("component_id.document").alias("leader"))
    )
    joined = join_lookups(fingerprints, {"node": canonical})
    return joined.withColumn("leader", F.coalesce("leader", "document"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest id in the connected component formed by fingerprints within
    Hamming distance `radius`. It is null only if every id in the component is null.

    Returns one row per input row, so empty input gives empty output. Other columns are ignored and
    texts are not truncated. Null and blank texts have fingerprint 0 and are clustered as usual.
    """
    return _assign_groups(docs, shingle_words, radius).select(
        "document.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each `simhash_groups` cluster, with all columns.

    Ties on the id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    is_canonical = F.expr("document = leader").alias("stays")
    counts = (
        _assign_groups(docs, shingle_words, radius)
        .groupBy("document", is_canonical)
        .count()
    )
    duplicates = materialize(counts.where("NOT stays OR count > 1"))
    rows = docs.select(
        document_key("text").alias("document"), F.struct("*").alias("row")
    )
    if duplicates.where("count > 1").isEmpty():
        # There is no key skew, and each task's duplicate keys are far smaller than its texts.
        join_hint = "shuffle_hash" if fits_hash_join(duplicates) else "merge"
        return rows.join(duplicates.hint(join_hint), "document", "left_anti").select(
            "row.*"
        )
    # Copies of a repeated row are spread across tasks, and each task emits only one of them.
    unique_rows = join_lookups(rows, {"document": duplicates}, "left_anti")
    repeated_rows = join_lookups(
        rows, {"document": duplicates.where("stays")}, "left_semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["document"])).select("row.*")
