"""Test that the store commits atomically, applies loads idempotently, and never deletes files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from halfstar.operators.sizing import estimated_bytes
from halfstar.operators.upserts import KeyedTable
from halfstar.session import run_in_parallel
from halfstar.sources import store as store_module
from halfstar.sources.files import content_fingerprint, file_fingerprint
from halfstar.sources.scratch import (
    materialize,
    materialize_all,
    release,
    shared_folder,
)
from halfstar.sources.store import Store
from tests.support import (
    Stopped,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    make_df,
)

COUNTS_TABLE = KeyedTable("counts", ["id"], {"n": "sum"})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def ids(store: Store, name: str = "numbers") -> list[int]:
    return [row[0] for row in collect_sorted_rows(store.latest().read(name))]


def test_publish_replaces_all_tables_without_deleting_files(spark, store, tmp_path):
    first_version = store.publish(
        lambda draft: draft.write_all(
            {name: lambda: spark.range(3) for name in ("numbers", "old")}
        )
    )
    files_before = set(tmp_path.rglob("*"))
    store.publish_table("numbers", spark.range(5, 7))
    assert store.latest().table_names == ["numbers"]
    assert ids(store) == [5, 6]
    assert first_version.read("old").count() == 3
    assert files_before < set(tmp_path.rglob("*"))
    assert store.latest().superseded_paths() == first_version.paths(
        "numbers"
    ) + first_version.paths("old")
    assert first_version.superseded_paths() == []


def test_failed_write_preserves_previous_version(spark, store):
    def write_and_fail(draft):
        draft.write("numbers", spark.range(100))
        raise Stopped

    with pytest.raises(Stopped):
        store.publish(write_and_fail)
    with pytest.raises(LookupError):
        ids(store)

    store.publish_table("numbers", spark.range(2))
    with pytest.raises(Stopped):
        store.update(write_and_fail, "load")
    assert ids(store) == [0, 1]
    assert store.latest().last_batch("load") is None


def test_stage_is_recomputed_only_when_inputs_change(spark, store):
    first_version = store.publish_table("numbers", spark.range(1), inputs="a")
    assert (
        store.publish_table("numbers", spark.range(2), inputs="a").identity
        == first_version.identity
    )
    assert (
        store.publish_table("numbers", spark.range(3), inputs="b").identity
        != first_version.identity
    )
    assert ids(store) == [0, 1, 2]


def test_update_is_idempotent_per_load_and_batch(spark, store):
    def append_row(row_id: int, load_id: str, batch_id: int) -> None:
        df = spark.range(row_id, row_id + 1)
        store.update(lambda draft: draft.append("numbers", df), load_id, batch_id)

    for row_id, (load_id, batch_id) in enumerate(
        [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]
    ):
        append_row(row_id, load_id, batch_id)
    assert ids(store) == [0, 2, 3]


def test_publish_fails_on_concurrent_commit(spark, store):
    def write_with_concurrent_commit(draft):
        draft.write("numbers", spark.range(1))
        store.publish_table("numbers", spark.range(2))

    with pytest.raises(FileExistsError):
        store.publish(write_with_concurrent_commit)
    assert ids(store) == [0, 1]


def test_append_merges_schemas_by_column_name(spark, store):
    store.publish_table("rows", spark.sql("SELECT 1 AS a, 'x' AS b"))
    store.update(
        lambda draft: draft.append("rows", spark.sql("SELECT true AS c, 2 AS a"))
    )
    assert collect_sorted_rows(store.latest().read("rows")) == [
        (1, "x", None),
        (2, None, True),
    ]
    with pytest.raises(TypeError, match="'a'"):
        store.update(lambda draft: draft.append("rows", spark.sql("SELECT 2.5D AS a")))


def test_small_part_compaction_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    df = spark.range(2, numPartitions=1)

    def append_and_upsert(draft):
        draft.append("numbers", df)
        COUNTS_TABLE.upsert(draft, df.withColumn("n", F.lit(1)))

    part_counts = [
        len(store.update(append_and_upsert).paths("numbers")) for _ in range(5)
    ]
    assert part_counts == [1, 1, 2, 1, 2]
    assert ids(store) == [0] * 5 + [1] * 5
    assert collect_sorted_rows(COUNTS_TABLE.read(store.latest())) == [(0, 5), (1, 5)]


def test_route_creates_empty_tables_for_targets_without_rows(spark, store):
    df = spark.range(4).withColumn("to", F.when(F.col("id") < 1, "a").otherwise("b"))
    version = store.publish(lambda draft: draft.route(df, "to", ["a", "b", "c"]))
    assert collect_sorted_rows(version.row_counts(["a", "b", "c"])) == [
        ("a", 1),
        ("b", 3),
        ("c", 0),
    ]
    assert version.read("c").columns == ["id"]
    assert version.superseded_paths() == []


def test_reading_small_delta_avoids_full_table_aggregation(spark, store):
    def upsert(keys_df):
        return store.update(
            lambda draft: COUNTS_TABLE.upsert(draft, keys_df.withColumn("n", F.lit(1)))
        )

    upsert(spark.range(20_000))
    version = upsert(spark.range(19_999, 20_001))
    broadcast_threshold = estimated_bytes(version.read("counts", slice(1, None)))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        current_df = COUNTS_TABLE.read(version)
        assert "LeftAnti" in get_executed_plan(current_df)
    expected = [(key, 2 if key == 19_999 else 1) for key in range(20_001)]
    assert collect_sorted_rows(current_df) == expected

    compacted_df = COUNTS_TABLE.read(store.update(COUNTS_TABLE.compact))
    assert "Exchange" not in get_executed_plan(compacted_df)
    assert collect_sorted_rows(compacted_df) == expected


def test_content_fingerprint_ignores_only_row_and_column_order(spark):
    def fingerprint(rows, columns=("user_id", "movie_id", "rated_at")):
        return content_fingerprint(make_df(spark, "ratings", rows).select(*columns))

    a, b = (1, 2, 3.0, None), (4, 5, 3.0, 6)
    assert fingerprint([a, b]) == fingerprint(
        [b, a], ("rated_at", "movie_id", "user_id")
    )
    assert (
        len(
            {
                fingerprint([]),
                fingerprint([a]),
                fingerprint([a, a]),
                fingerprint([b, b]),
                fingerprint([(1, None, 3.0, 2)]),
            }
        )
        == 5
    )


def test_file_fingerprint_detects_new_and_modified_files(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    fingerprints = [
        file_fingerprint(spark, tmp_path),
        file_fingerprint(spark, tmp_path),
    ]
    for name in ("a", "b"):
        (tmp_path / name).write_text("22")
        fingerprints.append(file_fingerprint(spark, tmp_path))
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 3


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(shared_dir) for file in files
    )


def test_publish_cleans_up_only_its_own_scratch_tables(spark, store):
    existing_df = materialize(spark.range(3))
    scratch_files = []

    def write_tables(draft):
        (copy_df,) = materialize_all(existing_df)
        scratch_files.extend(Path(urlparse(file).path) for file in copy_df.inputFiles())
        Store(spark, f"{store.root}-inner").publish_table("numbers", copy_df)
        draft.write("numbers", copy_df)

    store.publish(write_tables)
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert ids(store) == [0, 1, 2]
    assert existing_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_run_in_parallel_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "test")
    assert run_in_parallel(
        spark, lambda: 1, lambda: sc.getLocalProperty("purpose")
    ) == [1, "test"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(3))
    scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    release(external_df, scratch_df)
    assert external_df.count() == 3 and not scratch_dir.exists()
