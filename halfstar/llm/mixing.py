"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is upsampled in full epochs. The remainder of its target is
sampled following Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each
document gets an exponential key scaled by its quality, and the smallest keys are selected until
their sizes sum to the remainder. This reduces to one cutoff key per source, so texts are never
sorted or shuffled. Keys are hash-based, so the sample is the same across reruns and task retries.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import get_byte_buffer, segment_counts, bytes_isin
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import make_text_udf
from halfstar.operators.joins import join_lookups
from halfstar.operators.ranking import with_row_number
from halfstar.sources.scratch import materialize

MAX_EPOCHS = 3

# Floor on quality weights, so that every document has a nonzero sampling probability.
MIN_QUALITY = 0.01

# ASCII whitespace delimits words. Digits and code symbols are rare in prose.
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_NON_PROSE_BYTES = b"0123456789#*$%&|<>{}=\\"

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to `default`."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin in source code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [F.asc_nulls_last("source")])
        weight = F.lit(list(weights))[(F.col("place") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_counts(texts: pa.Array) -> pa.Array:
    """Count the words in each text, delimited by ASCII whitespace."""
    data, offsets = get_byte_buffer(texts)
    is_whitespace = bytes_isin(data, _WHITESPACE_BYTES)
    is_boundary = np.append(True, is_whitespace)
    is_boundary[offsets] = True
    return pa.array(segment_counts(is_boundary[:-1] & ~is_whitespace, offsets))


def prose_shares(texts: pa.Array) -> pa.Array:
    """Return a cheap quality weight: the fraction of characters that aren't digits or code symbols."""
    data, offsets = get_byte_buffer(texts)
    n_non_prose = segment_counts(bytes_isin(data, _NON_PROSE_BYTES), offsets)
    return pa.array(1 - n_non_prose / pc.utf8_length(texts).to_numpy().clip(1))


@dataclass(frozen=True)
class Mix:
    """Sampling plan for a corpus. `quotas` has one row per source and `draws` one per document.

    A null source is treated as a regular source. Null or blank texts have size 0 and are never
    selected. Each source ends up within half a document of its target; rows with the same source,
    id, text and quality share a sampling key and count as one document for this bound. Texts are
    counted and selected in full, whatever their length. Other columns are passed through regardless
    of their names, and empty input produces an empty mix.
    """

    docs: DataFrame
    draw: Column
    draws: DataFrame
    quotas: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        fraction: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ) -> "Mix":
        """Allocate `fraction` of the total corpus size across sources in proportion to weight.

        Each target is capped at `max_epochs` times the source's size, and the excess is
        redistributed to the other sources by weight. `size` defaults to the word count and
        `quality` to `prose_shares`. Null, NaN or lower quality values are set to `MIN_QUALITY`.
        """
        if size is None:
            size = make_text_udf(docs.sparkSession, word_counts, "bigint")(
                sanitize_text()
            )
        if quality is None:
            quality = make_text_udf(docs.sparkSession, prose_shares, "double")(
                sanitize_text()
            )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1
        ) / 2**53
        rate = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
        draw = F.struct(
            F.struct("source").alias("origin"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            (-F.log(uniform) / rate).alias("key"),
        )
        draws = materialize(
            docs.select("doc_id", draw.alias("draw")).select("doc_id", "draw.*")
        )

        source_sizes = draws.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _allocate_targets(
            weight_fn(materialize(source_sizes)), fraction, max_epochs
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        quotas = targets.select(
            F.struct("source").alias("origin"),
            "source_size",
            "target",
            epochs.alias("epochs"),
            (F.col("target") - epochs * F.col("source_size")).alias("remainder"),
        )
        with_cutoffs = quotas.join(_compute_cutoffs(draws, quotas), "origin", "left")
        return cls(docs, draw, draws, materialize(with_cutoffs))

    def _with_copies(self, draws: DataFrame) -> DataFrame:
        key, cutoff = F.col("key"), F.col("cutoff")
        sampled = F.coalesce(
            (key < cutoff) | ((key == cutoff) & F.col("inclusive")), F.lit(False)
        )
        copies = F.when(
            F.col("size") > 0, F.col("epochs") + sampled.cast("int")
        ).otherwise(0)
        return join_lookups(draws, {"origin": self.quotas}).withColumn("copies", copies)

    def selection(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies` per row."""
        selected_size = (F.col("size") * F.col("copies")).alias("taken")
        copies_df = self._with_copies(self.draws)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", selected_size, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per selected copy."""
        df = self.docs.select(F.struct("*").alias("row"), self.draw.alias("draw"))
        copies_df = self._with_copies(df.select("row", "draw.*"))
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return copies_df.select("row", repeats).select("row.*")


def _allocate_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add `target` by repeatedly capping over-capacity sources and redistributing the excess."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = (F.col("source_size") * max_epochs).cast("double")
    is_capped, prev_n_capped = F.lit(False), None
    while True:
        sum_cols = (
            F.col("source_size"),
            F.when(is_capped, capacity),
            F.when(~is_capped, weight),
        )
        totals = sources.agg(F.count_if(is_capped), *map(F.sum, sum_cols)).fillna(0)
        n_capped, total_size, capped_size, uncapped_weight = totals.first()
        allocation = (
            weight * (fraction * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else F.lit(0)
        )
        if n_capped == prev_n_capped:
            return sources.withColumn(
                "target", F.when(is_capped, capacity).otherwise(allocation)
            )
        is_capped = is_capped | (allocation > capacity)
        prev_n_capped = n_capped


def _compute_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the `cutoff` key and its `inclusive` flag for each source with a nonzero remainder.

    The cutoff is the key at which the cumulative size reaches the remainder. Keys are
    range-partitioned, so a large source spans many partitions. Prefix sums of the partition totals
    locate the partition containing the cutoff, and only that one needs a row-level running sum.
    """

    def find_cutoff_row(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        """Return the row where cumulative `size` reaches `remainder`, net of the preceding rows."""
        running_size = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        remaining = df.withColumn(
            "remainder", F.col("remainder") - (running_size - F.col("size"))
        )
        return remaining.where("remainder > 0 AND remainder <= size")

    key_sizes = (
        draws.where("size > 0")
        .groupBy("origin", "key")
        .agg(F.sum("size").alias("size"))
    )
    partitioned = key_sizes.repartitionByRange("origin", "key")
    # Materialize, because Spark resamples the range boundaries on every evaluation.
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    totals = partitioned.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    totals = totals.join(quotas.select("origin", "remainder"), "origin")
    cutoff_ranges = find_cutoff_row(totals, ["origin"], "range").drop("size")
    cutoffs = find_cutoff_row(
        partitioned.join(cutoff_ranges, ["origin", "range"]), ["origin", "range"], "key"
    )
    inclusive = 2 * F.col("remainder") >= F.col("size")
    return cutoffs.select(
        "origin", F.col("key").alias("cutoff"), inclusive.alias("inclusive")
    )
