"""Remove long repeated substrings from a corpus using a distributed suffix sort.

Implements the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). Shuffling the keys of a full suffix array would move hundreds of
times the corpus size, so only suffixes that start at anchors are sorted (see `stretches`):

1. Count anchors by hash. A stretch with a unique anchor has no duplicates and is filtered out.
2. Range-partition the remaining suffixes by prefix using sampled splitters. Ties are also split to
   avoid skew, so a passage shared by a third of all documents spans many buckets. A range too
   large for one bucket is split again at evenly spaced positions among its own suffixes.
3. Sort each bucket's suffixes with multikey quicksort, and again by the preceding text. The longest
   common prefixes of adjacent suffixes in the two orders identify exactly which windows are equal.
4. A window can have a duplicate in another bucket only if it matches the bucket's first or last
   suffix. One copy of each such window is reversed and goes through steps 2 and 3 again, now
   partitioned by its other half. The few that hit a boundary in both passes are grouped by value.

Hashes are used only to prune stretches; every removal is verified by comparing bytes. Full texts
are materialized once and never shuffled; the results are joined back to that copy.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    get_byte_buffer,
    binary_array_from_offsets,
    lengths_to_offsets,
    find_run_starts,
    copy_byte_ranges,
    is_run_start,
)
from halfstar.llm.pinned_rows import materialize_with_row_ids, join_annotations
from halfstar.llm.stretches import (
    MIN_WINDOW_BYTES,
    choose_anchor_length,
    find_stretches,
    collapse_periodic_runs,
)
from halfstar.llm.suffix_sort import Suffixes
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import (
    Batches,
    map_batches,
    materialize_and_release,
    iter_text_blocks,
    make_text_udf,
)
from halfstar.operators.sizing import shuffle_partitions

WINDOW_BYTES = 200

# Number of suffixes sorted at once, at about 1 KB of memory each. Sampled splitters target this
# size, and no bucket exceeds twice this size.
BUCKET_ROWS = 100_000

# Spread a small corpus across the shuffle partitions as long as each gets this fraction of a bucket.
MIN_BUCKET_SHARE = 1 / 32

# The sample for the initial splitters is collected on the driver, so the number of ranges is capped
# at the larger of this and the shuffle partition count. Larger corpora get several buckets per range.
MAX_RANGES = 1_000

# A row with `data` is a stretch whose anchor is at byte offset `lead`. A row with null `data` is a
# confirmed repeated range. Documents are keyed by row id (`pin`), as ids may be null or duplicated.
_RANGE_SCHEMA = "pin bigint, start int, end int, lead int, data binary"


def _build_range_batch(
    documents: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    lead: np.ndarray | None = None,
    data: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a `_RANGE_SCHEMA` batch for the given rows of `documents`."""
    if data is None:
        lead = np.zeros_like(rows)
        data = pa.nulls(len(rows), pa.binary())
    int_columns = {"start": start, "end": end, "lead": lead}
    columns = {"pin": documents["pin"].take(rows)}
    columns |= {name: values.astype(np.int32) for name, values in int_columns.items()}
    return pa.record_batch(columns | {"data": data})


def _emit_anchors(batches: Batches, window_bytes: int) -> Batches:
    for block in iter_text_blocks(batches):
        data, offsets = get_byte_buffer(block["text"])
        stretches = find_stretches(data, offsets, window_bytes)
        positions = (stretches.anchor - offsets[stretches.row]).astype(np.int32)
        anchors = (
            block.select(["pin"])
            .take(stretches.row)
            .append_column("anchor", pa.array(positions))
        )
        yield anchors.append_column("anchor_hash", pa.array(stretches.anchor_hash))


def _find_unique_anchors(indexed_docs: DataFrame, window_bytes: int) -> DataFrame:
    """Return the positions of globally unique anchors for each `pin`, as the array `lone`.

    Listing unique rather than repeated anchors avoids a potentially skewed join on the hash.
    """
    texts = indexed_docs.select("pin", "row.text")
    schema = "pin bigint, anchor int, anchor_hash bigint"
    anchors = map_batches(
        texts, partial(_emit_anchors, window_bytes=window_bytes), schema
    )
    location = [F.min(name).alias(name) for name in ("pin", "anchor")]
    unique = (
        anchors.groupBy("anchor_hash")
        .agg(F.count("*").alias("n"), *location)
        .where("n = 1")
    )
    with_all_docs = unique.unionByName(
        indexed_docs.select("pin"), allowMissingColumns=True
    )
    return with_all_docs.groupBy("pin").agg(F.collect_list("anchor").alias("lone"))


def _extract_stretches(batches: Batches, window_bytes: int) -> Batches:
    for block in iter_text_blocks(batches):
        data, offsets = get_byte_buffer(block["text"])
        parent_rows = pc.list_parent_indices(block["lone"]).to_numpy()
        is_unique = np.zeros(len(data), bool)
        is_unique[offsets[parent_rows] + block["lone"].flatten().to_numpy()] = True
        stretches = find_stretches(data, offsets, window_bytes)
        candidates, runs = collapse_periodic_runs(
            data, stretches.where(~is_unique[stretches.anchor])
        )

        yield _build_range_batch(
            block,
            runs.row,
            runs.start - offsets[runs.row],
            runs.end - offsets[runs.row],
        )
        base = offsets[candidates.row]
        lead = candidates.anchor - candidates.start
        text = copy_byte_ranges(data, candidates.start, candidates.end)
        yield _build_range_batch(
            block,
            candidates.row,
            candidates.start - base,
            candidates.end - base,
            lead,
            text,
        )


class _WindowExtent:
    """Tracks the minimum and maximum anchor offset among the recorded windows of each stretch."""

    def __init__(self, n_stretches: int) -> None:
        self._least, self._most = np.full((2, n_stretches), -1)

    def add(self, rows: np.ndarray, anchor_offset: int) -> None:
        """Record a window for each row. Must be called in ascending order of `anchor_offset`."""
        self._least[rows[self._most[rows] < 0]] = anchor_offset
        self._most[rows] = anchor_offset

    def around_anchors(
        self, window_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the recorded rows and the bytes covered before and after each anchor position."""
        rows = np.flatnonzero(self._most >= 0)
        return rows, self._most[rows], window_bytes - self._least[rows]


def _compare_in_bucket(batches: list[pa.RecordBatch], window_bytes: int) -> Batches:
    """Yield a bucket's repeated ranges, then the reversed stretches that may match other buckets."""
    bucket = pa.concat_batches(batches)
    anchor_len = choose_anchor_length(window_bytes)
    batches.clear()
    data, offsets = get_byte_buffer(bucket["data"])
    lead = bucket["lead"].to_numpy()
    anchors = offsets[:-1] + lead
    n = len(bucket)
    size = len(data)
    forward = Suffixes(data, anchors, offsets[1:]).sort()
    backward = Suffixes(
        data[::-1], size - anchors - anchor_len, size - offsets[:-1]
    ).sort()

    # Equal windows are close together in the forward order, which makes the sorts below cheap.
    min_offset = (window_bytes - (offsets[1:] - anchors))[forward.order]
    max_offset = lead[forward.order]
    repeated = _WindowExtent(n)
    unresolved = _WindowExtent(n)
    for offset in range(window_bytes - anchor_len + 1):
        rows = forward.order[(min_offset <= offset) & (offset <= max_offset)]
        fwd_rank = forward.classes(window_bytes - offset)
        bwd_rank = backward.classes(anchor_len + offset)
        window_keys = fwd_rank[rows] * (n + 1) + bwd_rank[rows]
        order = np.argsort(window_keys, kind="stable")
        rows = rows[order]
        is_first = is_run_start(window_keys[order])
        repeated.add(rows[~(is_first & np.roll(is_first, -1))], offset)
        min_rank, max_rank = fwd_rank[forward.order[[0, -1]]]
        distinct = rows[is_first]
        unresolved.add(
            distinct[
                (fwd_rank[distinct] == min_rank) | (fwd_rank[distinct] == max_rank)
            ],
            offset,
        )

    anchor_pos = bucket["start"].to_numpy() + lead
    rows, before, after = repeated.around_anchors(window_bytes)
    yield _build_range_batch(
        bucket, rows, anchor_pos[rows] - before, anchor_pos[rows] + after
    )
    rows, before, after = unresolved.around_anchors(window_bytes)
    reversed_data = copy_byte_ranges(
        data[::-1], size - anchors[rows] - after, size - anchors[rows] + before
    )
    yield _build_range_batch(
        bucket,
        rows,
        -anchor_pos[rows] - after,
        before - anchor_pos[rows],
        after - anchor_len,
        reversed_data,
    )


def _compare_or_defer(batches: Batches, window_bytes: int, limit: int) -> Batches:
    """Compare a partition as one bucket, or pass it through with its `range` id if over `limit`."""
    batches = iter(batches)
    buffered = []
    n_buffered = 0
    for batch in batches:
        buffered.append(batch)
        if (n_buffered := n_buffered + len(batch)) > limit:
            for deferred in chain(buffered, batches):
                yield pa.record_batch(deferred.columns, deferred.schema.names)
            return
    for result in _compare_in_bucket(buffered, window_bytes) if buffered else ():
        yield result.append_column("range", pa.nulls(len(result), pa.int32()))


def split_into_buckets(
    batches: Batches, bucket_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Split sorted rows into buckets every `bucket_rows` rows and wherever `range` changes."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        row_offset = 0
        for batch in batches:
            ranges = batch["range"].to_numpy()
            bucket_ids = (row_offset + np.arange(len(batch))) // bucket_rows
            for start, end in pairwise(
                [*find_run_starts(ranges, bucket_ids), len(batch)]
            ):
                yield (ranges[start], bucket_ids[start]), batch.slice(
                    start, end - start
                )
            row_offset += len(batch)

    return (
        [part for _, part in bucket]
        for _, bucket in groupby(iter_keyed_slices(), itemgetter(0))
    )


def _compare_in_turn(batches: Batches, window_bytes: int, bucket_rows: int) -> Batches:
    for bucket in split_into_buckets(batches, bucket_rows):
        yield from _compare_in_bucket(bucket, window_bytes)


def _sort_and_compare(
    ranges: DataFrame, window_bytes: int, bucket_rows: int
) -> DataFrame:
    """Range-partition, sort and compare the stretches in `ranges` (steps 2 and 3 above)."""
    n_partitions = shuffle_partitions(ranges.sparkSession)
    max_ranges = max(n_partitions, MAX_RANGES)
    suffix = F.substring("data", F.col("lead") + 1, F.lit(window_bytes))

    def partition_by_suffix(df: DataFrame, n_rows: int) -> DataFrame:
        n_buckets = n_rows / bucket_rows
        parallelism = min(n_buckets / MIN_BUCKET_SHARE, n_partitions)
        n_ranges = max(min(n_buckets, max_ranges), parallelism, 1)
        return df.repartitionByRange(math.ceil(n_ranges), suffix, "pin", "start")

    def split_and_compare(df: DataFrame, n_rows: int) -> DataFrame:
        # Spark's sort spills to disk, so a task can stream a range of any size bucket by bucket.
        sorted_df = partition_by_suffix(df, n_rows).sortWithinPartitions(
            "range", suffix
        )
        compare_buckets = partial(
            _compare_in_turn, window_bytes=window_bytes, bucket_rows=bucket_rows
        )
        return materialize_and_release(
            map_batches(sorted_df, compare_buckets, _RANGE_SCHEMA)
        )

    stretches = ranges.where(F.isnotnull("data"))
    if (n_stretches := stretches.count()) > max_ranges * bucket_rows:
        return split_and_compare(stretches.withColumn("range", F.lit(0)), n_stretches)
    buckets = partition_by_suffix(stretches, n_stretches).withColumn(
        "range", F.spark_partition_id()
    )
    compare = partial(
        _compare_or_defer, window_bytes=window_bytes, limit=2 * bucket_rows
    )
    compared = materialize_and_release(
        map_batches(buckets, compare, f"{_RANGE_SCHEMA}, range int")
    )
    results = compared.where("range IS NULL").drop("range")
    deferred = compared.dropna(subset="range")
    n_deferred = deferred.count()
    return (
        results.union(split_and_compare(deferred, n_deferred))
        if n_deferred
        else results
    )


def _compare_by_value(ranges: DataFrame, window_bytes: int) -> DataFrame:
    """Find repeated windows by grouping on their bytes. Each bucket emits only a few per value."""
    offset = F.explode(F.sequence(F.lit(0), F.length("data") - window_bytes)).alias(
        "skip"
    )
    windows = ranges.where(F.isnotnull("data")).select("*", offset)
    value = F.substring("data", F.col("skip") + 1, F.lit(window_bytes))
    with_counts = windows.withColumn("n", F.count("*").over(Window.partitionBy(value)))
    start = F.col("start") + F.col("skip")
    return with_counts.where("n > 1").select("pin", start, start + window_bytes)


def _find_repeated_ranges(
    indexed_docs: DataFrame, window_bytes: int, bucket_rows: int
) -> DataFrame:
    """Return sorted, possibly overlapping `ranges` covering exactly each `pin`'s repeated windows."""
    unique_anchors = materialize_and_release(
        _find_unique_anchors(indexed_docs, window_bytes)
    )
    annotated = join_annotations(indexed_docs, unique_anchors).select(
        "pin", "row.text", "note.lone"
    )
    extract = partial(_extract_stretches, window_bytes=window_bytes)
    stretches = materialize_and_release(map_batches(annotated, extract, _RANGE_SCHEMA))
    forward = _sort_and_compare(stretches, window_bytes, bucket_rows)
    backward = _sort_and_compare(forward, window_bytes, bucket_rows)

    forward_repeats = (
        stretches.union(forward).where(F.isnull("data")).select("pin", "start", "end")
    )
    backward_repeats = backward.where(F.isnull("data")).select(
        "pin", -F.col("end"), -F.col("start")
    )
    repeats = forward_repeats.union(backward_repeats).union(
        _compare_by_value(backward, window_bytes)
    )
    ranges = repeats.select("pin", F.struct("start", "end").alias("range"))
    with_all_docs = ranges.unionByName(
        indexed_docs.select("pin"), allowMissingColumns=True
    )
    return with_all_docs.groupBy("pin").agg(
        F.sort_array(F.collect_set("range")).alias("ranges")
    )


def _remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into maximal spans and remove them from the text."""
    data, offsets = get_byte_buffer(texts)
    row = pc.list_parent_indices(ranges).to_numpy()
    start, end = (
        offsets[row] + column.to_numpy() for column in ranges.flatten().flatten()
    )
    max_end = np.maximum.accumulate(end)
    is_span_start = is_run_start(row) | (start > np.roll(max_end, 1))
    row, start, end = (
        row[is_span_start],
        start[is_span_start],
        max_end[np.roll(is_span_start, -1)],
    )

    lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    first_span = np.searchsorted(row, np.arange(len(offsets)))
    deduped = binary_array_from_offsets(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[first_span]
    )
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(first_span.astype(np.int32), spans)
    columns = {"n_bytes": np.diff(offsets), "removed": removed, "kept": deduped}
    return pa.record_batch(columns).to_struct_array()


def remove_repeated_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `removed` and `kept` for each row.

    A byte is removed if it is part of a substring of `window_bytes` that also occurs at another
    position, in the same text or another. All occurrences are removed, including overlapping ones
    and those in duplicate rows. `removed` lists maximal, sorted, end-exclusive spans of UTF-8 byte
    offsets. A span may split a character, so the remaining text, `kept`, is binary.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are
    not truncated. Other columns are ignored, and empty input gives empty output.
    """
    if window_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"A window needs at least {MIN_WINDOW_BYTES} bytes")
    indexed_docs = materialize_with_row_ids(
        docs.select("doc_id", sanitize_text().alias("text"))
    )
    repeats = materialize_and_release(
        _find_repeated_ranges(indexed_docs, window_bytes, bucket_rows)
    )
    result_type = (
        "n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    )
    result = make_text_udf(docs.sparkSession, _remove_spans, result_type)(
        "text", "ranges"
    )
    annotated = join_annotations(indexed_docs, repeats).select("row.*", "note.*")
    return annotated.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
