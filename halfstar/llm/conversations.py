"""Detect faults in chat transcripts and repair their structure at minimum edit cost.

Spark sorts and classifies the turns and applies the edits. Only two characters per turn, the role
initial and the fault flag, are passed to the search (see `edit_search`).

No task collects more than one *segment* of turns. Most conversations fit in a single segment.
Longer ones are range-partitioned into several, and each segment is solved independently for every
pair of start and end states. The same search then runs over those summaries to choose the best
combination.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.edit_search import (
    BLANK,
    DELETE,
    DUPLICATE,
    FINISHED,
    INSERT,
    KEEP,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    EditSearch,
    Move,
    get_next_role,
    get_next_state,
)
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    materialize_and_release,
    make_row_udf,
)
from halfstar.operators.joins import join_lookups
from halfstar.operators.ranking import with_row_number
from halfstar.sources.scratch import materialize

TURNS_PER_SEGMENT = 512

FAULT_FLAGS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_STEP_TYPE = "array<array<struct<audit string, cost bigint, state int>>>"
_EDITS_TYPE = (
    "struct<cost bigint, audit string, turns array<struct<source int, role string>>>"
)
_DIGESTS_PER_BATCH = 1024


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to get a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _collect_segments(turns: DataFrame) -> DataFrame:
    """Collect the sorted `turns`, `initials` and `faults` for each `conv_id` and `segment`."""
    text = F.col("text")
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(~text.rlike(f"[^{_WHITESPACE_CHARS}]"), BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~text.rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    role_initial = F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial")
    turn = F.struct(
        "turn", "role", "text", "is_repeat", role_initial, fault.alias("fault")
    )
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    code_cols = {
        f"{name}s": F.array_join(f"turns.{name}", "") for name in ("initial", "fault")
    }
    return turns.groupBy("conv_id", "segment").agg(sorted_turns).withColumns(code_cols)


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Build one segment per short conversation, running from `START` to `FINISHED`."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    segment_cols = {
        "segment": F.lit(0).cast("bigint"),
        "is_repeat": F.row_number().over(duplicate_window) > 1,
    }
    segments = _collect_segments(turns.repartition("conv_id").withColumns(segment_cols))
    return segments.withColumns(
        {
            "entry": F.lit(START),
            "goal": F.lit(FINISHED),
            "first_turn": F.lit(0).cast("bigint"),
        }
    )


def _summarise_segment(
    initials: str, faults: str, costs: EditCosts
) -> list[list[tuple]]:
    step = EditSearch.of_turns(initials, faults, costs).as_step()
    return [list(map(tuple, moves)) for moves in step]


def _chain_segment_summaries(summaries: pa.Table, costs: EditCosts) -> pa.Table:
    """Choose the boundary states and compute the turn offsets for one conversation's segments."""
    summaries = summaries.sort_by("segment")
    steps = [
        [[Move(**m) for m in moves] for moves in step]
        for step in summaries["step"].to_pylist()
    ]
    boundary_moves = EditSearch(steps, costs).cheapest()[:-2]
    states = [move.state for move in boundary_moves]
    turn_counts = (
        len(move.audit) - move.audit.count(DELETE) for move in boundary_moves
    )
    columns = {name: summaries[name] for name in ("conversation", "segment")}
    columns["entry"] = pa.array([START, *states], pa.int32())
    columns["goal"] = pa.array([*states, FINISHED], pa.int32())
    return pa.table(columns | {"first_turn": list(accumulate(turn_counts, initial=0))})


def _build_chained_segments(
    turns: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments with globally optimal `entry` and `goal` states."""
    numbered = with_row_number(turns, ["conv_id", "turn", "role", "text"])
    keyed_turns = numbered.withColumn(
        "said", F.expr("struct(conv_id, role, sha2(text, 256) AS text)")
    )
    occurrences = keyed_turns.groupBy("said").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    segment_cols = {
        "segment": F.expr(f"(place - 1) div {segment_turns:d}"),
        "is_repeat": F.coalesce(F.col("place") > F.col("first"), F.lit(False)),
    }
    joined = join_lookups(
        keyed_turns, {"said": materialize(occurrences.where("n > 1"))}
    )
    segments = materialize_and_release(
        _collect_segments(joined.withColumns(segment_cols))
    )

    summarise_udf = make_row_udf(
        turns.sparkSession, partial(_summarise_segment, costs=costs), _STEP_TYPE
    )
    step = summarise_udf("initials", "faults").alias("step")
    summaries = segments.select(_conversation_key(), "segment", step)
    schema = (
        summaries.drop("step").schema.toDDL()
        + ", entry int, goal int, first_turn bigint"
    )
    boundaries = map_groups(
        summaries.groupBy("conversation"),
        partial(_chain_segment_summaries, costs=costs),
        schema,
    )
    keyed_segments = segments.select("*", _conversation_key())
    return keyed_segments.join(
        materialize(boundaries), ["conversation", "segment"]
    ).drop("conversation")


@lru_cache(maxsize=4096)
def _compute_edits(
    initials: str, faults: str, entry: int, goal: int, costs: EditCosts
) -> tuple:
    """Return the cost, the audit string, and each repaired turn's source index and new role.

    The source index is None for inserted turns, and the role is None if it is unchanged.
    """
    moves = EditSearch.of_turns(initials, faults, costs).cheapest(entry, goal)
    turns, state = [], entry
    for source_idx, move in enumerate(moves):
        for edit in move.audit.replace(DELETE, ""):
            role = None if edit == KEEP else get_next_role(state)
            turns.append((None if edit == INSERT else source_idx, role))
            state = get_next_state(state)
        state = move.state
    return (
        sum(move.cost for move in moves),
        "".join(move.audit for move in moves),
        turns,
    )


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(edit: Column) -> Column:
        source_turn = F.get("turns", edit.source)
        return F.struct(
            F.coalesce(edit.role, source_turn.role).alias("role"),
            F.coalesce(source_turn.text, F.lit("")).alias("text"),
            source_turn.turn.alias("given_turn"),
        )

    edits_udf = make_row_udf(
        segments.sparkSession, partial(_compute_edits, costs=costs), _EDITS_TYPE
    )
    return segments.withColumn(
        "edits", edits_udf("initials", "faults", "entry", "goal")
    ).select(
        *("conv_id", "segment", "is_whole", "first_turn", "initials", "faults"),
        *("edits.cost", "edits.audit"),
        F.transform("edits.turns", build_repaired_turn).alias("turns"),
    )


def _stream_digests(batches: Batches) -> Batches:
    """Hash each conversation's sorted parts incrementally, without buffering the conversation."""

    def iter_parts() -> Iterator[tuple[pa.Scalar, pa.Scalar]]:
        for batch in batches:
            yield from zip(batch["conv_id"], batch["part"])

    def iter_digests() -> Iterator[tuple[pa.Scalar, str]]:
        for conv_id, conv_parts in groupby(iter_parts(), itemgetter(0)):
            digest = hashlib.sha256()
            for _, part in conv_parts:
                digest.update(part.as_buffer())
            yield conv_id, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        ids, digests = zip(*rows)
        yield pa.record_batch(
            [pa.array(ids, ids[0].type), pa.array(digests)], ["conv_id", "sha256"]
        )


@dataclass(frozen=True)
class Repair:
    """Minimum-cost repair of each conversation in a table of `conv_id`, `turn`, `role`, `text`.

    Rows are ordered by `turn`, nulls first, with ties broken by role and text. Null roles and
    texts are treated as empty strings, and all rows with a null id form one conversation. Roles
    are identified by their first letter. An exact copy of a row is treated like any other
    duplicate. Texts and conversations are never truncated, whatever their length. Other columns
    are ignored, and empty input produces no rows.
    """

    sizes: DataFrame
    segments: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_turns: int = TURNS_PER_SEGMENT,
    ) -> "Repair":
        """Compute and materialize the repairs. `segment_turns` only affects partitioning."""
        text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
        keyed_turns = turns.select("conv_id", "turn", *text_cols, _conversation_key())
        turn_decimal = F.col("turn").cast("decimal(20,0)")
        n_missing = (
            F.max(turn_decimal) - F.min(turn_decimal) + 1 - F.count_distinct("turn")
        ).try_cast("bigint")
        gaps = F.when(F.count("turn") > 0, n_missing).otherwise(0).alias("gaps")
        sizes = materialize(
            keyed_turns.groupBy("conv_id").agg(F.count("*").alias("n"), gaps)
        )

        long_keys = sizes.where(F.col("n") > segment_turns).select(_conversation_key())
        if long_keys.isEmpty():
            segments = _build_single_segments(keyed_turns).withColumn(
                "is_whole", F.lit(True)
            )
        else:
            lookup = {"conversation": materialize(long_keys)}
            single_segments = _build_single_segments(
                join_lookups(keyed_turns, lookup, "left_anti")
            )
            long_conv_turns = join_lookups(keyed_turns, lookup, "left_semi").drop(
                "conversation"
            )
            chained_segments = _build_chained_segments(
                long_conv_turns, costs, segment_turns
            )
            segments = single_segments.withColumn("is_whole", F.lit(True)).unionByName(
                chained_segments.withColumn("is_whole", F.lit(False))
            )
        return cls(sizes, materialize_and_release(_apply_edits(segments, costs)))

    def report(self) -> DataFrame:
        """Return `gaps`, the `FAULT_FLAGS` counts, `illegal`, `cost` and `audit` per `conv_id`.

        `gaps` counts the turn numbers missing between the minimum and maximum, and is null if that
        overflows 64 bits. Each row is counted under its first matching fault only: blank (all
        whitespace), duplicate (same role and text as an earlier row), or truncated (does not end
        in `.`, `!` or `?`). `illegal` counts invalid role transitions between adjacent turns.
        `audit` lists the edits by initial: Delete, Insert, Keep and Rerole. Cost ties are broken
        by taking the lexicographically smallest audit string.
        """
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("segment", "initials", "faults", "audit"))
        )
        code_cols = {
            name: F.array_join(F.col("parts")[name], "")
            for name in ("initials", "faults", "audit")
        }
        combined = self.segments.drop("turns").unionByName(
            self.sizes, allowMissingColumns=True
        )
        sums = [F.sum(name).alias(name) for name in ("gaps", "cost")]
        aggregated = (
            combined.groupBy("conv_id")
            .agg(*sums, sorted_parts.alias("parts"))
            .withColumns(code_cols)
        )

        def count_matches(column: str, pattern: str) -> Column:
            return F.regexp_count(column, F.lit(pattern)).cast("bigint")

        return aggregated.select(
            *("conv_id", "gaps"),
            *[
                count_matches("faults", flag).alias(name)
                for name, flag in FAULT_FLAGS.items()
            ],
            count_matches("initials", "(?!su|ua|au).(?=.)").alias("illegal"),
            *("cost", "audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, zero-based `turn`, `role`, `text`, `given_turn`.

        `given_turn` is the original turn number. Inserted turns have empty text and a null
        `given_turn`.
        """
        indexed_turn = F.posexplode("turns").alias("index", "row")
        exploded = self.segments.select("conv_id", "first_turn", indexed_turn)
        return exploded.selectExpr("conv_id", "first_turn + index AS turn", "row.*")

    def digests(self) -> DataFrame:
        """Return the hex `sha256` of each `conv_id`'s repaired turns, as `role:text` lines."""
        lines = F.transform(
            "turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
        )
        separator = F.expr(r"if(first_turn > 0 AND size(turns) > 0, '\n', '')")
        parts = self.segments.withColumn(
            "part", F.concat(separator, F.array_join(lines, "\n"))
        )
        single_digests = parts.where("is_whole").select(
            "conv_id", F.sha2("part", 256).alias("sha256")
        )
        chained_parts = parts.where("NOT is_whole").select("conv_id", "segment", "part")
        sorted_parts = chained_parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        return single_digests.union(
            map_batches(sorted_parts, _stream_digests, single_digests.schema.toDDL())
        )
