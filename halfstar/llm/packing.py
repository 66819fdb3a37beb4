"""Pack token pieces into as few training sequences as possible.

The packing depends only on the number of pieces of each length, so it is planned once from the
length histogram (see `packing_plan`), whose row count is bounded by the sequence capacity. Spark
then assigns row numbers in length order and derives each piece's sequence and offset from them.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.packing_plan import Plan, plan_packing
from halfstar.llm.pinned_rows import materialize_with_row_ids, join_annotations
from halfstar.operators.ranking import with_row_number
from halfstar.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_place",
    "end_place",
    "first_sequence",
    "first_offset",
    "in_a_row",
)


def _build_slot_table(plan: Plan, histogram: Mapping[int, int]) -> pa.Table:
    """Map each (layout, length) pair to the range of length-ordered row numbers that fills it."""
    lengths = sorted(histogram)
    next_row_num = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
    )
    rows, sequence_id = [], 0
    for layout, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_slots in Counter(layout).items():
            first_row_num = next_row_num[length]
            next_row_num[length] += n_slots * n_sequences
            rows.append(
                (
                    length,
                    first_row_num,
                    next_row_num[length],
                    sequence_id,
                    offset,
                    n_slots,
                )
            )
            offset += n_slots * length
        sequence_id += n_sequences
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, with no gaps between pieces.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Other columns are passed through, but existing `sequence_id` and `offset` columns
    are replaced. Pieces of equal length, however many, are ordered by a hash of their ids so that
    adjacent input rows are not packed together. Duplicate rows each get their own slot, and empty
    input returns no rows.
    """
    tiebreaker = F.xxhash64("doc_id", "piece").alias("turn")
    row_struct = F.struct("*").alias("row")
    df = materialize(
        pieces.drop("sequence_id", "offset").select("length", tiebreaker, row_struct)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: the plan has a few layouts per distinct length, regardless of piece count.
    plan = plan_packing(histogram, capacity)
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan, histogram))
    joined = with_row_number(df, ["length", "turn"]).join(F.broadcast(slots), "length")
    return joined.where("first_place <= place AND place < end_place").select(
        "row.*",
        F.expr("first_sequence + (place - first_place) div in_a_row").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (place - first_place) % in_a_row * length").alias(
            "offset"
        ),
    )


def pack_tokens(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the `pack_pieces` rows with their `ids`, clustered by sequence and sorted by offset.

    The pieces are materialized once. Slots are assigned from lengths alone and joined back, so the
    tokens are shuffled only by the final repartition on `sequence_id`. Duplicate rows, extra
    columns and empty input are handled as in `pack_pieces`.
    """
    indexed = materialize_with_row_ids(pieces.drop("sequence_id", "offset"))
    assigned = pack_pieces(
        indexed.select("pin", "row.doc_id", "row.piece", "row.length"), capacity
    )
    assignments = materialize(assigned.select("pin", "sequence_id", "offset"))
    packed = join_annotations(indexed, assignments).select("row.*", "note.*")
    return packed.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
