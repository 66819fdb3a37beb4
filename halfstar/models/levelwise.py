"""Level-wise training of a regression forest, without caching any state per row and tree.

MLlib caches each row's bootstrap count and current node for every tree, which takes hundreds of
bytes per row. This module stores only the bins and the rating. Each pass recomputes the counts from
a hash of the row's position, and the nodes from the splits so far. Tasks build rating histograms by
node, sampled feature and bin, and one shuffle merges each node's histograms to choose its split.

Nodes use heap indexing: the root is 1, and the children of n are 2n and 2n + 1. Each histogram cell
(a `tally`) is a complex number, row count + i * label sum, so a single addition updates both.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import exp, factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, release_shuffles, scratch_scope

# The arrays are dense over all possible nodes and bins, which is practical up to these limits.
MAX_DEPTH = 12
MAX_BINS = 256

# Consecutive rows packed into one chunk, and the number of chunks a task processes at a time.
RUN_ROWS = 128
BLOCK_RUNS = 256

# Maximum histogram cells per task (64 MB). A level that needs more takes several passes.
MAX_TALLIES = 1 << 22
NODES_PER_GROUP = 128

# Histograms hold small values in wide cells, which zstd compresses far better than the shuffle codec.
TALLY_CODEC = "zstd"

# Half-star labels are accumulated as packed integers for speed: the count in the low COUNT_BITS
# bits, and the sum of half stars above them. Neither can overflow within these label and row limits.
COUNT_BITS = 28
MAX_HALF_STARS = 100
MAX_WHOLE_ROWS = 1 << 24

# Lookup table from a 16-bit random number to a row's bootstrap count, distributed as Poisson(1).
_POISSON_SHARES = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
BOOTSTRAP_COUNTS = _POISSON_SHARES.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

SPLIT_SCHEMA = (
    "slot bigint, draw bigint, bin bigint, gain double, "
    "n double, total double, n_left double, total_left double"
)

Batches = Iterator[pa.RecordBatch]


class TreeArrays(NamedTuple):
    """Arrays indexed by tree and node. If `gain` > 0, bins of `feature` above `bin` go right."""

    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    tally: np.ndarray


def _pack_row_chunks(binned: DataFrame, lowest: float) -> DataFrame:
    """Pack rows into chunks with the `first` row's position and all rows' `bins` and `labels`."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            offsets = pa.array(
                [*range(0, len(batch), RUN_ROWS), len(batch)], pa.int32()
            )
            bins = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["bins"]), b"")
            labels = np.split(
                batch["rating"].to_numpy() - lowest, offsets.to_numpy()[1:-1]
            )
            first = batch["position"].take(offsets[:-1])
            yield pa.record_batch(
                dict(first=first, bins=bins, labels=[*map(bytes, labels)])
            )

    indexed = binned.withColumn("position", F.monotonically_increasing_id())
    chunks = indexed.mapInArrow(
        pack_batches, "first bigint, bins binary, labels binary"
    )
    # Every task emits a histogram for every node, so the files should yield few, evenly sized tasks.
    return chunks.coalesce(binned.sparkSession.sparkContext.defaultParallelism)


def _tally_level(
    chunks: DataFrame,
    split_ids: np.ndarray,
    sampled_features: np.ndarray,
    multipliers: np.ndarray,
    thresholds: Sequence[np.ndarray],
) -> DataFrame:
    """Build one level's partial histograms, with one output row per task and group of nodes.

    `tallies` holds the histograms by node, sampled feature and bin, starting at the node in `slot`.
    `sampled_features` holds the candidate features by tree, node of this level and draw.
    `split_ids` encodes the feature and bin of each split in the levels above, and `multipliers`
    derive a per-tree hash from each row's hash.
    """
    n_trees, n_nodes, n_draws = sampled_features.shape
    n_features = len(thresholds)
    n_bins = max(map(len, thresholds)) + 1
    min_in_bag_hash = int(BOOTSTRAP_COUNTS.searchsorted(1)) << 48
    unique_split_ids, split_ids = np.unique(split_ids, return_inverse=True)
    conditions = [
        divmod(split_id, n_features) for split_id in unique_split_ids.tolist()
    ]
    # Indices are always in range, and NumPy gathers about twice as fast in this mode.
    take = partial(np.ndarray.take, mode="wrap")

    def unpack_block(
        block: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins = np.frombuffer(b"".join(block["bins"].to_pylist()), np.uint8).reshape(
            -1, n_features
        )
        labels = np.frombuffer(b"".join(block["labels"].to_pylist()))
        sizes = pc.binary_length(block["labels"]).to_numpy() // labels.itemsize
        offsets = np.repeat(block["first"].to_numpy() - (sizes.cumsum() - sizes), sizes)
        # Hash the row positions with the SplitMix64 output function.
        hashes = (offsets + np.arange(1, len(labels) + 1)).astype(
            np.uint64
        ) * 0x9E3779B97F4A7C15
        hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
        return np.ascontiguousarray(bins.T), labels, hashes ^ hashes >> 31

    def assign_nodes(split_bits: np.ndarray, tree: int, n_rows: int) -> np.ndarray:
        """Return each row's node in this level of `tree`.

        `split_bits` has one bit per split and row. A row's path so far selects its next bit.
        """
        nodes = np.zeros(n_rows, np.min_scalar_type(n_nodes - 1))
        path = []
        for level in range(n_nodes.bit_length() - 1):
            bits = split_bits.take(split_ids[tree, 1 << level : 2 << level], axis=0)
            for went_right in path:
                bits, right = bits[: len(bits) // 2], bits[len(bits) // 2 :]
                right ^= bits
                right &= went_right
                bits ^= right
            path.append(bits[0])
            nodes += nodes
            nodes += np.unpackbits(bits[0], count=n_rows)
        return nodes

    def accumulate_block(
        sums: np.ndarray, bins: np.ndarray, row_stats: np.ndarray, hashes: np.ndarray
    ) -> None:
        """Add `row_stats` to each tree's histograms, weighted by the rows' bootstrap counts."""
        split_bits = np.stack(
            [
                np.packbits(bins[feature] > split_bin)
                for split_bin, feature in conditions
            ]
        )
        for tree, multiplier in enumerate(multipliers):
            tree_hashes = hashes * multiplier
            in_bag_rows = np.flatnonzero(tree_hashes >= min_in_bag_hash)
            tree_hashes = take(tree_hashes, in_bag_rows)
            tree_hashes >>= 48
            weighted_stats = take(row_stats, in_bag_rows)
            weighted_stats *= take(BOOTSTRAP_COUNTS, tree_hashes.view(np.int64))
            nodes = take(
                assign_nodes(split_bits, tree, len(row_stats)), in_bag_rows
            ).astype(np.int64)
            node_offsets = nodes * (n_draws * n_bins)
            for draw, feature_offsets in enumerate(
                sampled_features[tree].T * len(row_stats)
            ):
                cells = take(feature_offsets, nodes)
                cells += in_bag_rows
                cells[:] = take(bins, cells)
                cells += node_offsets
                np.add.at(sums[tree, draw * n_bins :], cells, weighted_stats)

    def build_histograms(batches: Batches) -> Batches:
        histograms = np.zeros((n_trees, n_nodes * n_draws * n_bins), complex)
        int_buffer = np.zeros(histograms.shape, np.int64)
        n_buffered = 0

        def flush_buffer() -> None:
            for histogram, sums in zip(histograms, int_buffer):
                histogram.real += sums & (1 << COUNT_BITS) - 1
                histogram.imag += (sums >> COUNT_BITS) / 2
                sums.fill(0)

        for batch in batches:
            for start in range(0, len(batch), BLOCK_RUNS):
                bins, labels, hashes = unpack_block(batch.slice(start, BLOCK_RUNS))
                half_stars = (2 * labels).clip(0, MAX_HALF_STARS).astype(np.int64)
                if (half_stars != 2 * labels).any():
                    accumulate_block(histograms, bins, 1 + 1j * labels, hashes)
                    continue
                if n_buffered + len(labels) > MAX_WHOLE_ROWS:
                    flush_buffer()
                    n_buffered = 0
                accumulate_block(
                    int_buffer, bins, 1 + (half_stars << COUNT_BITS), hashes
                )
                n_buffered += len(labels)
        flush_buffer()
        by_node = histograms.reshape(n_trees * n_nodes, -1)
        for slot in range(0, len(by_node), NODES_PER_GROUP):
            if (group := by_node[slot : slot + NODES_PER_GROUP]).any():
                compressed = pa.compress(group.tobytes(), TALLY_CODEC, asbytes=True)
                yield pa.record_batch(
                    {"slot": [slot], "size": [group.nbytes], "tallies": [compressed]}
                )

    return chunks.mapInArrow(
        build_histograms, "slot bigint, size bigint, tallies binary"
    )


def _best_splits(
    tallies: DataFrame, n_draws: int, n_bins: int, min_leaf: int
) -> DataFrame:
    """Find each node's best split by variance reduction. `gain` is 0 if no valid split helps."""

    def select_splits(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        parts = (
            pa.decompress(part.as_buffer(), size, TALLY_CODEC)
            for part in group["tallies"]
        )
        histograms = sum(np.frombuffer(part, complex) for part in parts)
        left = (
            histograms.reshape(-1, n_draws, n_bins)
            .cumsum(axis=2)
            .reshape(-1, n_draws * n_bins)
        )
        parent = left[:, -1:]
        right = parent - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left.real - right.imag / right.real
            gains = left.real * right.real * np.square(mean_diff / parent.real)
        gains[np.minimum(left.real, right.real) < max(min_leaf, 1)] = 0
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        parent, left = parent[:, 0], left[nodes, best]
        return pa.table(
            {
                "slot": group["slot"][0].as_py() + nodes,
                "draw": best // n_bins,
                "bin": best % n_bins,
                "gain": gains[nodes, best],
                "n": parent.real,
                "total": parent.imag,
                "n_left": left.real,
                "total_left": left.imag,
            }
        )

    return tallies.groupBy("slot").applyInArrow(select_splits, SPLIT_SCHEMA)


def grow_trees(
    binned: DataFrame,
    thresholds: Sequence[np.ndarray],
    lowest: float,
    *,
    n_trees: int,
    max_depth: int,
    n_draws: int,
    min_leaf: int,
    seed: int,
) -> TreeArrays:
    """Train trees to predict `rating` minus `lowest`, each on a bootstrap sample of all rows.

    `binned` is the output of `bin_features`, deterministically partitioned and sorted. Each node
    considers `n_draws` randomly sampled features.
    """
    n_features = len(thresholds)
    n_bins = max(map(len, thresholds)) + 1
    shape = n_trees, 2 << max_depth
    trees = TreeArrays(
        *(np.zeros(shape, dtype) for dtype in (int, int, float, complex))
    )
    rng = np.random.default_rng(seed % 2**64)
    multipliers = rng.integers(2**64, size=n_trees, dtype=np.uint64) | 1

    def split_level(chunks: DataFrame, tree_ids: np.ndarray, n_nodes: int) -> None:
        sampled_features = rng.random((len(tree_ids), n_nodes, n_features)).argsort()[
            ..., :n_draws
        ]
        split_ids = (
            trees.bin[tree_ids, :n_nodes] * n_features
            + trees.feature[tree_ids, :n_nodes]
        )
        histograms = _tally_level(
            chunks, split_ids, sampled_features, multipliers[tree_ids], thresholds
        )
        # Materialize first: a collected DataFrame keeps its shuffle files until Python releases it.
        splits = materialize(
            _best_splits(histograms, n_draws, n_bins, min_leaf)
        ).toArrow()
        slot, draw, split_bin, gain, n, total, n_left, total_left = map(
            np.asarray, splits
        )
        tree = tree_ids[slot // n_nodes]
        node = n_nodes + slot % n_nodes
        trees.tally[tree, node] = n + 1j * total
        if max_depth:
            is_active = (node == 1) | (trees.gain[tree, node // 2] > 0)
            trees.gain[tree, node] = gain * is_active
            trees.feature[tree, node] = sampled_features.reshape(-1, n_draws)[
                slot, draw
            ]
            trees.bin[tree, node] = split_bin
            trees.tally[tree, 2 * node] = n_left + 1j * total_left
            trees.tally[tree, 2 * node + 1] = n - n_left + 1j * (total - total_left)

    with scratch_scope(binned.sparkSession):
        chunks, active_trees = materialize(_pack_row_chunks(binned, lowest)), np.arange(
            n_trees
        )
        release_shuffles(binned.sparkSession)
        for level in range(max(max_depth, 1)):
            trees_per_pass = max(MAX_TALLIES // (n_draws * n_bins << level), 1)
            for start in range(0, len(active_trees), trees_per_pass):
                split_level(
                    chunks, active_trees[start : start + trees_per_pass], 1 << level
                )
                # Histograms double with every level, so the last two levels dominate shuffle size.
                if level >= max_depth - 2:
                    release_shuffles(binned.sparkSession)
            active_trees = np.flatnonzero(
                trees.gain[:, 1 << level : 2 << level].any(axis=1)
            )
    return trees
