"""Merge-on-read tables with one current row per key and order-independent upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.sizing import fits_broadcast
from halfstar.sources.store import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A stored table and the rules for merging rows that share a key.

    `merge` maps every non-key column to "sum" or "max". Both are commutative and associative, so
    the result does not depend on how changes are batched, and Spark partially aggregates hot keys
    before the shuffle. An upsert writes only the changed keys, so its cost scales with the batch
    rather than the table; changes are merged with existing rows on read. Keys are never null.
    """

    name: str
    key: Sequence[str]
    merge: Mapping[str, str]

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key using the merge rules."""
        agg_exprs = [
            F.call_function(agg_func, F.col(name)).alias(name)
            for name, agg_func in self.merge.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)

    def upsert(self, pending: PendingSnapshot, changes_df: DataFrame) -> None:
        """Insert rows with new keys and merge the rest into the existing rows."""
        if self.name in pending.table_names:
            pending.append(self.name, self.combine(changes_df), self.combine)
        else:
            pending.write(self.name, self.combine(changes_df))

    def compact(self, pending: PendingSnapshot) -> None:
        """Rewrite the table as a single directory of current rows, so reads need no merge."""
        pending.write(self.name, self.read(pending))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows. For small change sets, unchanged rows are not shuffled."""
        base_df = snapshot.read(self.name, slice(1))
        if len(snapshot.paths(self.name)) == 1:
            return base_df
        changes_df = snapshot.read(self.name, slice(1, None))
        key_cols = list(self.key)
        if fits_broadcast(base_df) or not fits_broadcast(changes_df):
            return self.combine(base_df.union(changes_df))
        changed_keys_df = F.broadcast(changes_df.select(key_cols))
        affected_df = base_df.join(changed_keys_df, key_cols, "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changed_keys_df, key_cols, "left_anti").unionByName(
            self.combine(affected_df)
        )
