"""Versioned output directories with atomic multi-table commits.

Each table is written as plain Parquet to a new directory. A small manifest, written last,
commits the new version by listing its directories:

    <root>/_versions/0000000002.json
    <root>/<table>/0000000002-<random>/part-*.parquet

An interrupted job writes no manifest, so readers still see the previous version. Nothing is
overwritten or deleted; retention of `superseded_paths` is up to the store's owner.
A store supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.session import run_in_parallel
from halfstar.sources.files import Folder
from halfstar.sources.parquet import write_parquet
from halfstar.sources.scratch import scratch_scope

# Tiered compaction: this many trailing parts with the same load count are merged into one.
# Both the part count and the write amplification grow logarithmically with the number of loads.
PARTS_PER_MERGE = 10

# Glob for the directories written by `PendingSnapshot`: <table>/<version>-<random>.
PART_PATTERN = f"*/{'[0-9]' * 10}-{'[0-9a-f]' * 12}"

# Reading zero parts gives a table's schema without listing its files.
NO_PARTS = slice(0)

TableBuilders = Mapping[str, Callable[[], DataFrame]]


class Snapshot:
    """A point-in-time view of a store's tables, artifact directories and metadata (`notes`)."""

    def __init__(self, spark: SparkSession, root: str, manifest: Mapping) -> None:
        self.spark = spark
        self.root = root
        self.number: int = manifest.get("number", 0)
        self.notes: dict = dict(manifest.get("notes", {}))
        self._tables: dict = dict(manifest.get("tables", {}))
        self._folders: dict = dict(manifest.get("folders", {}))

    def manifest(self) -> dict:
        return {
            "number": self.number,
            "notes": self.notes,
            "tables": self._tables,
            "folders": self._folders,
        }

    @property
    def identity(self) -> str:
        """The unique ID of this version, which downstream stages can use as their `inputs`."""
        return self.notes["identity"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the Parquet directories of a table's parts, oldest first."""
        if name not in self._tables:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return [f"{self.root}/{part['path']}" for part in self._tables[name]["parts"]]

    def read(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read a table, or a slice of its parts, using the schema in the manifest."""
        paths = self.paths(name)[parts]
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def last_batch(self, load_id: str) -> int | None:
        """Return the last batch ID that `Store.update` committed for a load, or None."""
        return self.notes.get("applied", {}).get(load_id)

    def folder(self, name: str) -> str:
        """Return the path of an artifact directory, such as a saved random forest model."""
        return f"{self.root}/{self._folders[name]}"

    def current_paths(self) -> dict[str, list[str]]:
        """Return this version's directories by name, for other tools to read without duplicates."""
        artifact_paths = {name: [self.folder(name)] for name in self._folders}
        return {name: self.paths(name) for name in self._tables} | artifact_paths

    def superseded_paths(self) -> list[str]:
        """Return directories from earlier versions and failed runs that this version does not use.

        The store's owner may delete them once no reader depends on an earlier version.
        """
        part_paths = [
            part["path"] for table in self._tables.values() for part in table["parts"]
        ]
        referenced = {
            tuple(path.split("/")[:2])
            for path in [*part_paths, *self._folders.values()]
        }
        existing = [
            path.split("/") for path in Folder(self.spark, self.root).find(PART_PATTERN)
        ]
        return [
            f"{self.root}/{name}/{part}"
            for name, part in existing
            if (name, part) not in referenced and int(part.split("-")[0]) <= self.number
        ]

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return `table_name` and `n_rows` for the given tables, counted from the written files."""
        names_df = self.spark.tvf.explode(F.lit(list(names))).toDF("table_name")
        counts_df = names_df.withColumn("n", F.lit(0))
        for name in names:
            counts_df = counts_df.union(self.read(name).select(F.lit(name), F.lit(1)))
        return counts_df.groupBy("table_name").agg(F.sum("n").alias("n_rows"))


class PendingSnapshot(Snapshot):
    """An uncommitted version, visible only to its writer."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's content with `df` and return a scan of the written data."""
        self._record(name, df.schema, [self._write_part(name, df, loads=0)])
        return self.read(name)

    def write_all(self, tables: TableBuilders) -> None:
        """Build and write independent tables in parallel."""

        def build_and_write(name: str) -> None:
            self.write(name, tables[name]())

        run_in_parallel(
            self.spark, *[partial(build_and_write, name) for name in tables]
        )

    def route(self, df: DataFrame, route_col: str, names: Sequence[str]) -> None:
        """Write the given tables in one pass, routing each row to the table named in `route_col`."""
        path = self._new_path(f"by_{route_col}")
        write_parquet(df, f"{self.root}/{path}", [route_col])
        output_dir = Folder(self.spark, f"{self.root}/{path}")
        schema = df.drop(route_col).schema
        for name in names:
            part = {"path": f"{path}/{route_col}={name}", "loads": 0}
            self._record(
                name, schema, [part] if output_dir.has(f"{route_col}={name}") else []
            )

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows, merging schemas by column name. Columns missing on either side read as null.

        `compact_fn` is applied whenever small parts are compacted into one.
        """
        schema, parts = df.schema, []
        if name in self._tables:
            existing_df = self.read(name, NO_PARTS)
            _require_same_types(existing_df, df)
            schema = existing_df.unionByName(df, allowMissingColumns=True).schema
            parts = self._tables[name]["parts"]
        parts = [*parts, self._write_part(name, df, loads=1)]
        self._record(name, schema, parts)

        tail = slice(-PARTS_PER_MERGE, None)
        while [part["loads"] for part in parts[tail]] == [
            parts[-1]["loads"]
        ] * PARTS_PER_MERGE:
            load_count = parts[-1]["loads"] * PARTS_PER_MERGE
            compacted_part = self._write_part(
                name, compact_fn(self.read(name, tail)), load_count
            )
            parts = [*parts[:-PARTS_PER_MERGE], compacted_part]
            self._record(name, schema, parts)

    def new_folder(self, name: str) -> str:
        """Register and return a unique path for an artifact that is not a Parquet table."""
        self._folders[name] = self._new_path(name)
        return self.folder(name)

    def _new_path(self, name: str) -> str:
        return f"{name}/{self.number:010d}-{uuid4().hex[:12]}"

    def _write_part(self, name: str, df: DataFrame, loads: int) -> dict:
        path = self._new_path(name)
        write_parquet(df, f"{self.root}/{path}")
        return {"path": path, "loads": loads}

    def _record(self, name: str, schema: StructType, parts: list[dict]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "parts": parts}


def _require_same_types(existing_df: DataFrame, new_df: DataFrame) -> None:
    dtypes = dict(existing_df.dtypes)
    mismatched_cols = [
        name for name, dtype in new_df.dtypes if dtypes.get(name, dtype) != dtype
    ]
    if mismatched_cols:
        raise TypeError(
            f"The columns {mismatched_cols} have other types in the stored table"
        )


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


class Store:
    """An output directory with numbered versions.

    Scratch tables created while writing a version are deleted when the write finishes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._manifests = Folder(spark, f"{root}/_versions")
        self._last_seen = 0

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        # Streams add a version per batch, so list the directory once, then probe for newer ones.
        version = self._last_seen or int(
            (self._manifests.last("*.json") or "0").split(".")[0]
        )
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        manifest = (
            json.loads(self._manifests.read(_manifest_name(version))) if version else {}
        )
        return Snapshot(self.spark, self.root, manifest)

    def publish(
        self, write_fn: Callable[[PendingSnapshot], object], inputs: str | None = None
    ) -> Snapshot:
        """Replace the store's content with what `write_fn` writes to an empty pending snapshot.

        `inputs` is a fingerprint of the source data and settings. If it matches that of the
        current version, that version is returned unchanged. This lets an interrupted run resume
        without recomputing completed stages or reusing stale ones.
        """
        current = self.latest()
        if inputs is not None and current.notes.get("inputs") == inputs:
            return current
        return self._commit(
            {"number": current.number + 1, "notes": {"inputs": inputs}}, write_fn
        )

    def publish_table(
        self, name: str, df: DataFrame, inputs: str | None = None
    ) -> Snapshot:
        """Publish a version that contains a single table. See `publish`."""
        return self.publish(lambda pending: pending.write(name, df), inputs)

    def update(
        self,
        update_fn: Callable[[PendingSnapshot], object],
        load_id: str | None = None,
        batch_id: int = 0,
    ) -> Snapshot:
        """Apply `update_fn` and commit, unless this batch of the load is already committed.

        Batch IDs must increase within a load. Each ID is committed in the same manifest as its
        data, so retries neither lose nor duplicate rows. An update without a `load_id` is always
        applied.
        """
        current = self.latest()
        applied = current.notes.get("applied", {})
        if load_id in applied and batch_id <= applied[load_id]:
            return current
        notes = {
            **current.notes,
            "applied": {**applied, load_id: batch_id} if load_id else applied,
        }
        manifest = {**current.manifest(), "number": current.number + 1, "notes": notes}
        return self._commit(manifest, update_fn)

    def _commit(
        self, manifest: Mapping, write_fn: Callable[[PendingSnapshot], object]
    ) -> Snapshot:
        pending = PendingSnapshot(self.spark, self.root, manifest)
        with scratch_scope(self.spark):
            write_fn(pending)
        pending.notes["identity"] = uuid4().hex
        self._manifests.write_new(
            _manifest_name(pending.number), json.dumps(pending.manifest())
        )
        return Snapshot(self.spark, self.root, pending.manifest())
