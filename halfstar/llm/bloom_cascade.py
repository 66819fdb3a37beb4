"""Exact set membership using a Bloom filter cascade, built and probed entirely in Spark SQL.

The first level encodes the member keys. The second encodes the first level's false positives in the
key universe, the third encodes the members that are false positives of the second, and so on until
a level has no false positives. The first level to reject a key determines its membership (Larisch
et al., "CRLite", 2017). This takes a few bytes per member regardless of key length, and no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize

# The filters are sent to every task as literals. This limit fits about 20 million member keys.
MAX_CASCADE_BYTES = 64 << 20

# Target false positive probability for every level after the first. 1/2 would minimise size, but
# 1/16 needs a quarter as many levels, and each level costs a Spark job.
LATER_LEVEL_FPP = 1 / 16


class CascadeTooLarge(ValueError):
    """Raised when the filters would exceed the maximum size that may be sent to every task."""


@dataclass(frozen=True)
class _Shape:
    """Size and hash parameters that map keys to bit positions in one level."""

    seed: int
    n_words: int
    n_hashes: int

    @classmethod
    def for_keys(cls, seed: int, n_keys: int, fpp: float) -> "_Shape":
        n_hashes = max(1, round(-math.log2(fpp)))
        return cls(seed, math.ceil(n_keys * n_hashes / math.log(2) / 64), n_hashes)

    def hashes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def bit(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), F.lit(64 * self.n_words)
        )


@dataclass(frozen=True)
class BloomFilter:
    shape: _Shape
    words: tuple[int, ...]

    @classmethod
    def build(cls, keys: DataFrame, shape: _Shape) -> "BloomFilter":
        """Build a filter from the `key` column, collecting at most `shape.n_words` rows."""
        bits = F.transform(
            shape.hashes(), lambda hash_index: shape.bit(F.col("key"), hash_index)
        )
        bits_by_word = keys.select(F.explode(bits).alias("bit")).groupBy(
            F.shiftright("bit", 6)
        )
        nonzero_words = bits_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        ).toArrow()
        words = dict(zip(*(column.to_pylist() for column in nonzero_words.columns)))
        return cls(shape, tuple(words.get(index, 0) for index in range(shape.n_words)))

    def might_contain(self, key: Column) -> Column:
        # One string that Catalyst constant-folds to an array is far cheaper than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(hash_index: Column) -> Column:
            bit = self.shape.bit(key, hash_index)
            return F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int")) == 1

        return F.forall(self.shape.hashes(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact within a fixed key universe, but may be wrong outside it."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
    ) -> "BloomCascade":
        """Build a cascade from the `key` column of both inputs, ignoring duplicates and nulls.

        The universe is scanned twice, to size the first level and to probe it. Only keys that pass
        the filter are shuffled. Raises `CascadeTooLarge` before collecting a level that would take
        the cascade over `max_bytes`.
        """
        members, universe = (df.select("key").dropna() for df in (members, universe))
        level_keys = materialize(members.distinct())
        probe_keys = universe
        levels = ()
        while n_keys := level_keys.count():
            fpp = LATER_LEVEL_FPP if levels else _first_level_fpp(n_keys, universe)
            shape = _Shape.for_keys(len(levels), n_keys, fpp)
            if cls(levels).n_bytes + 8 * shape.n_words > max_bytes:
                raise CascadeTooLarge(
                    f"The listed keys need more than {max_bytes} bytes"
                )
            level = BloomFilter.build(level_keys, shape)
            positives = probe_keys.where(level.might_contain(F.col("key")))
            false_positives = (
                positives if levels else _exclude_keys(positives, level_keys)
            )
            level_keys, probe_keys, levels = (
                materialize(false_positives),
                level_keys,
                (*levels, level),
            )
        return cls(levels)

    @property
    def n_bytes(self) -> int:
        return 8 * sum(level.shape.n_words for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Check whether `key` is a member. Most keys short-circuit early in the first level."""
        is_member = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.might_contain(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _first_level_fpp(n_members: int, universe: DataFrame) -> float:
    """Return the false positive probability that yields about one false positive per member."""
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    return min(0.5, n_members / max(n_universe, 1))


def _exclude_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    tagged = keys.withColumn("listed", F.lit(False)).union(
        excluded.withColumn("listed", F.lit(True))
    )
    deduplicated = tagged.groupBy("key").agg(F.max("listed").alias("listed"))
    return deduplicated.where("NOT listed").select("key")
