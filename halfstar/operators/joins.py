"""Many-to-one lookup joins that tolerate data skew, even when a single key has most of the rows.

The movie catalog and per-user tables grow with the data, so none is broadcast without a size check.
With the session's `spark.sql.autoBroadcastJoinThreshold` as the limit:

- A lookup within the limit is broadcast.
- If the input rows are within the limit instead, as a streaming micro-batch often is, their keys
  are broadcast to filter the large lookup, which is scanned but not shuffled in full.
- Otherwise both sides are shuffled, with hot keys salted across many tasks. A shuffle hash join is
  used if each lookup partition is within the limit, else a sort-merge join, which can spill.
- If a minority of keys has most of the rows, as popular movies and active users do, their part of
  the lookup is broadcast and only the remaining keys' rows are shuffled.
- A Bloom filter of a lookup's keys is far smaller than the lookup. If it is within the limit, it
  removes most of the rows that the join would drop before they are shuffled.
"""

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from halfstar.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    fits_hash_join,
    shuffle_partitions,
)
from halfstar.sources.scratch import materialize, release

SALT = "_salt"

# Join types that drop rows with no match in the lookup.
DROPPING_JOINS = ("inner", "left_semi")

# Sampling is safe for finding hot and common keys: they affect only where rows are joined, not the result.
HOT_KEY_SAMPLE = 0.01
COMMON_KEY_SAMPLE = 0.03

# The fraction of the broadcast limit that common keys may use, the minimum assumed size of a key,
# and the minimum fraction of rows that must avoid the shuffle to justify a separate join.
FILL = 0.75
BYTES_PER_KEY = 16
MIN_SPARED_SHARE = 0.25

# Each key sets a few bits in one 64-bit word of a Bloom filter. The false positive rate is a few
# percent at the default number of keys per word, and about 50% at the maximum.
BITS_PER_KEY = 3
KEYS_PER_WORD = 6
MAX_KEYS_PER_WORD = 32

# Salt buckets hash to arbitrary partitions, so they must be much smaller than one to balance the load.
PIECES_PER_PARTITION = 8

# The maximum number of keys in a literal IN list, which can be pushed down to a file scan.
MAX_LISTED_KEYS = 1_000

# A column name, or a tuple of column names for a composite key.
JoinKey = str | tuple[str, ...]


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_types_match(rows: DataFrame, key: JoinKey, lookup: DataFrame) -> bool:
    """Return whether the key types match on both sides, as required for equal keys to hash equally."""
    return (
        rows.select(_key_columns(key)).dtypes == lookup.select(_key_columns(key)).dtypes
    )


class HotKeys:
    """Detect and salt keys with enough rows to cause straggler tasks.

    Each hot key gets a number of salts proportional to its share of the rows. Hot keys and their
    salts are therefore both bounded by a few per shuffle partition, regardless of the data.
    Keys are identified by hash, so any type is supported, as are nulls.
    """

    def __init__(self, rows: DataFrame, key: JoinKey) -> None:
        spark = rows.sparkSession
        self._hash = F.xxhash64(*_key_columns(key))
        sample_df = rows.select(_key_columns(key)).sample(HOT_KEY_SAMPLE, seed=0)
        key_counts = sample_df.groupBy(self._hash.alias("_hash")).count()
        row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
        n_salts = F.ceil(
            row_fraction * shuffle_partitions(spark) * PIECES_PER_PARTITION
        ).cast("int")
        hot_keys_df = key_counts.select("_hash", n_salts.alias("_salts")).where(
            F.col("_salts") > 1
        )
        # Collect to the driver, because both sides of a join must see identical salt counts.
        self._hot = spark.createDataFrame(hot_keys_df.toArrow())

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a hash of the row's ID columns and input partition ID. The partition ID separates
        even exact duplicates and, unlike a random number, stays the same when a task is retried.
        """
        id_columns = [name for name in rows.columns if name.endswith("_id")]
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *id_columns), "_salts").cast(
            "int"
        )
        return self._with_salt_count(rows).select(*rows.columns, salt.alias(SALT))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for every salt of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return self._with_salt_count(lookup).select(*lookup.columns, salts.alias(SALT))

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_hash", self._hash).join(
            F.broadcast(self._hot), "_hash", "left"
        )
        return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1)))


def _common_keys(
    rows: DataFrame, key: JoinKey, lookup: DataFrame, totals: DataFrame | None
) -> DataFrame | None:
    """Return the `_hash` of the most frequent keys whose lookup rows fit within the broadcast limit.

    Return None if the join needs no shuffle, or if too few rows would avoid the shuffle.
    """
    limit = broadcast_limit(rows.sparkSession)
    if limit <= 0 or fits_broadcast(lookup) or fits_broadcast(rows):
        return None
    if not _key_types_match(rows, key, lookup):
        return None
    max_keys = min(
        limit / BYTES_PER_KEY, lookup.count() * FILL * limit / estimated_bytes(lookup)
    )
    key_hash = F.xxhash64(*_key_columns(key)).alias("_hash")
    if totals is None:
        sample_df = rows.select(_key_columns(key)).sample(COMMON_KEY_SAMPLE, seed=0)
        key_counts = materialize(sample_df.groupBy(key_hash).count())
    else:
        key_counts = totals.select(key_hash, F.col("n").alias("count"))
    # Safe to collect: one row per distinct count, so O(sqrt(n)) rows for n counted rows.
    histogram = sorted(
        key_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    top_buckets = histogram[
        : bisect_right([*accumulate(n_keys for _, n_keys in histogram)], max_keys)
    ]
    # Discount each key's first sampled row, since it is no evidence that the key has more rows.
    n_unshuffled_rows = sum((count - 1) * n_keys for count, n_keys in top_buckets)
    common_keys = None
    if n_unshuffled_rows > MIN_SPARED_SHARE * sum(
        count * n_keys for count, n_keys in histogram
    ):
        common_keys = materialize(
            key_counts.where(F.col("count") >= top_buckets[-1][0]).select("_hash")
        )
    release(key_counts)
    return common_keys


def _bloom_filter(
    rows: DataFrame, key: JoinKey, lookup: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps all rows with a key in the lookup, plus some false positives.

    The filter is a no-op if the lookup has too many keys for it to fit within the broadcast limit.
    """
    max_words = broadcast_limit(rows.sparkSession) // BYTES_PER_KEY
    if max_words <= 0 or not _key_types_match(rows, key, lookup):
        return lambda df: df
    if (n_keys := lookup.count()) > max_words * MAX_KEYS_PER_WORD:
        return lambda df: df
    key_hash = F.xxhash64(*_key_columns(key))
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        n_keys // KEYS_PER_WORD + 1, max_words
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_df = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return lambda df: df.join(F.broadcast(bloom_df), may_match, "left_semi")


class _LookupPart(NamedTuple):
    """The lookup rows for a subset of key values, and a filter for the input rows with those values."""

    key: JoinKey
    lookup: DataFrame
    is_broadcast: bool
    select: Callable[[DataFrame], DataFrame] = lambda rows: rows
    is_common: bool = False


def _split_by_hot_keys(
    key: JoinKey, lookup: DataFrame, common_keys: DataFrame, how: str
) -> list[_LookupPart]:
    """Split a lookup into a materialized part for `common_keys` and a part for all other keys."""
    is_common_key = F.xxhash64(*_key_columns(key)) == F.col("_hash")

    def filter_common(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(common_keys), is_common_key, "left_semi")

    def exclude_common(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(common_keys), is_common_key, "left_anti")

    def filter_matched(rows: DataFrame) -> DataFrame:
        """Drop unmatched rows early so that they are not shuffled for another lookup."""
        return rows.join(
            F.broadcast(common_lookup.select(_key_columns(key))),
            _key_columns(key),
            "left_semi",
        )

    common_lookup = materialize(filter_common(lookup))
    # All-numeric rows have a fixed width in memory, so the key count already bounds their size.
    is_fixed_width = all(
        isinstance(field.dataType, NumericType) for field in common_lookup.schema
    )
    row_filter = filter_matched if how in DROPPING_JOINS else filter_common
    return [
        _LookupPart(
            key,
            common_lookup,
            is_fixed_width or fits_broadcast(common_lookup),
            row_filter,
            is_common=True,
        ),
        _LookupPart(key, exclude_common(lookup), False, exclude_common),
    ]


def join_lookups(
    rows: DataFrame,
    lookups: Mapping[JoinKey, DataFrame],
    how: str = "left",
    skewed: JoinKey | None = None,
    totals: Mapping[JoinKey, DataFrame] | None = None,
) -> DataFrame:
    """Join `rows` to each lookup in turn. Each lookup must be unique on its join key.

    `lookups` maps a join key in `rows` to its lookup table. `how` is "left", "inner", "left_semi"
    or "left_anti". Hot keys are detected on `rows` rather than on intermediate results, so no join
    is computed twice.

    `skewed` names a key for which a minority of values may have most of the rows. If its lookup is
    too large to broadcast, the part for those values is still broadcast, at the cost of doubling the
    scans of `rows`. The same applies to every key in `totals`, which maps a key to a materialized
    table of its values and their counts `n`, and finds more frequent values than sampling does.
    For the keys in `totals`, most rows that the lookup would drop are removed before any shuffle.
    """
    get_hot_keys, totals = cache(partial(HotKeys, rows)), totals or {}
    get_bloom_filter = cache(partial(_bloom_filter, rows))

    def split_lookup(key: JoinKey) -> list[_LookupPart]:
        lookup = lookups[key]
        may_split = key == skewed or key in totals
        common_keys = (
            _common_keys(rows, key, lookup, totals.get(key)) if may_split else None
        )
        if common_keys is None:
            return [_LookupPart(key, lookup, fits_broadcast(lookup))]
        return _split_by_hot_keys(key, lookup, common_keys, how)

    def join_parts(parts: Sequence[_LookupPart]) -> DataFrame:
        joined_df = reduce(lambda df, part: part.select(df), parts, rows)
        if how in DROPPING_JOINS and not all(part.is_broadcast for part in parts):
            for part in parts:
                if part.key in totals and not (part.is_common or fits_broadcast(rows)):
                    joined_df = get_bloom_filter(part.key, part.lookup)(joined_df)
        # Run shuffle joins before broadcast joins widen the rows, starting with the skewed key.
        ordered_parts = sorted(
            parts, key=lambda part: (part.is_broadcast, part.key != skewed)
        )
        for key, lookup, is_broadcast, *_ in ordered_parts:
            join_columns = _key_columns(key)
            if is_broadcast:
                joined_df = joined_df.join(F.broadcast(lookup), join_columns, how)
            elif fits_broadcast(rows):
                pruned_lookup = lookup.join(
                    F.broadcast(rows.select(join_columns).distinct()),
                    join_columns,
                    "left_semi",
                )
                joined_df = joined_df.join(pruned_lookup, join_columns, how)
            else:
                hot_keys = get_hot_keys(key)
                salted_lookup = hot_keys.replicate(lookup)
                if fits_hash_join(lookup):
                    salted_lookup = salted_lookup.hint("shuffle_hash")
                joined_df = (
                    hot_keys.spread(joined_df)
                    .join(salted_lookup, [*join_columns, SALT], how)
                    .drop(SALT)
                )
        new_columns = set(joined_df.columns) - set(rows.columns)
        lookup_columns = [
            name
            for part in parts
            for name in part.lookup.columns
            if name in new_columns
        ]
        return joined_df.select(*rows.columns, *lookup_columns)

    return reduce(
        DataFrame.unionByName, map(join_parts, product(*map(split_lookup, lookups)))
    )


def keep_known_keys(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose value for every key occurs in `reference_df`, not necessarily in the same row."""
    return join_lookups(
        rows, {key: reference_df.select(key).distinct() for key in keys}, "left_semi"
    )


def rows_not_in(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Anti-join `rows` to `other` on all shared columns, using null-safe equality.

    `other` may be far larger than `rows`. It is only scanned if `rows` can be broadcast, and is
    otherwise aggregated once. In both cases only the matches take part in the final join.
    """
    shared_columns = [name for name in rows.columns if name in other.columns]
    key_struct = F.struct(*shared_columns).alias("_shared")
    distinct_keys = rows.select(key_struct).distinct()
    if fits_broadcast(distinct_keys):
        matched_keys = (
            other.select(key_struct)
            .join(F.broadcast(distinct_keys), "_shared", "left_semi")
            .distinct()
        )
    else:
        tagged_df = rows.select(*shared_columns, F.lit(0).alias("_side")).union(
            other.select(*shared_columns, F.lit(1))
        )
        in_both = (F.min("_side") < F.max("_side")).alias("_in_both")
        matched_keys = (
            tagged_df.groupBy(shared_columns)
            .agg(in_both)
            .where("_in_both")
            .select(key_struct)
        )
    keyed_df = rows.select("*", key_struct)
    return join_lookups(
        keyed_df, {"_shared": materialize(matched_keys)}, "left_anti"
    ).drop("_shared")


def semi_join(rows: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in `reference_df`, which is usually small but can be any size."""
    keys = reference_df.select(key)
    key_values = [row[0] for row in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(key_values) <= MAX_LISTED_KEYS:
        return rows.where(F.col(key).isin(key_values))
    return keep_known_keys(rows, keys, [key])


class RepeatedLookup:
    """Inner-join the same rows to many successive lookups, as needed for iterative fitting.

    `lookup_bytes` is an upper bound on each lookup's size. If it exceeds the broadcast limit, the
    rows are salted, partitioned, sorted and cached once, so that each join shuffles only the
    lookup. Use as a context manager, which unpersists the cache on exit.
    """

    def __init__(self, rows: DataFrame, key: str, lookup_bytes: int) -> None:
        spark = rows.sparkSession
        self._key, self._rows, self._hot = key, rows, None
        if lookup_bytes > broadcast_limit(spark):
            self._hot = HotKeys(rows, key)
            salted_df = self._hot.spread(rows).repartition(
                shuffle_partitions(spark), key, SALT
            )
            self._rows = salted_df.sortWithinPartitions(key, SALT)

    def __enter__(self) -> "RepeatedLookup":
        if self._hot:
            # The planner uses a cache's partitioning only after the cache is materialized.
            self._rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._hot:
            self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        if self._hot:
            return self._rows.join(self._hot.replicate(lookup), [self._key, SALT]).drop(
                SALT
            )
        return self._rows.join(F.broadcast(lookup), self._key)
