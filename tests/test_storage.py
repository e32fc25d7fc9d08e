"""Tests for Store and the versioned and log-structured tables updated by incremental runs."""

import shutil

import pytest
from pyspark.sql.functions import col

from poolsight import Store
from poolsight.sources.files import get_shared_dir
from poolsight.sources.ledger import Ledger
from poolsight.sources.schemas import BIGINT, build_schema
from poolsight.sources.upserts import MAX_RETAINED_VERSIONS, VersionedTable
from tests.support import collect_sorted_rows


def test_store_defaults_to_shared_dir(spark):
    assert get_shared_dir(spark) in Store(spark).folder


def test_store_rejects_unmanaged_directory_and_conflicting_or_invalid_namespace(
    spark, tmp_path, store
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="neither empty nor a store"):
        Store(spark, folder=str(tmp_path))
    with pytest.raises(ValueError, match="belongs to another folder"):
        Store(spark, store.namespace, str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="plain SQL name"):
        Store(spark, "two words")


def test_store_can_be_reopened_with_special_characters_in_path(spark, tmp_path):
    original_store = Store(spark, folder=str(tmp_path / "it's 100% odd"))
    original_store.append_missing("numbers", spark.range(2), ["id"])
    reopened_store = Store(spark, original_store.namespace, original_store.folder)
    reopened_store.append_missing("numbers", spark.range(3), ["id"])
    assert collect_sorted_rows(reopened_store.table("numbers")) == [(0,), (1,), (2,)]


def test_orphaned_files_from_killed_append_are_not_committed(spark, tmp_path, store):
    store.append_missing("numbers", spark.range(0, 2, numPartitions=1), ["id"])
    part_file = next(tmp_path.rglob("*.parquet"))
    orphaned_task_dir = (
        part_file.parent / "_temporary" / "0" / "task_202001010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(part_file, orphaned_task_dir / "part-killed.parquet")
    store.append_missing("numbers", spark.range(3), ["id"])
    assert collect_sorted_rows(store.table("numbers")) == [(0,), (1,), (2,)]


def test_failed_upsert_leaves_table_unchanged(spark, store):
    table = VersionedTable(store, "squares", build_schema(id=BIGINT, square=BIGINT))
    table.upsert(spark.range(3).selectExpr("id", "id AS square"), ["id"], 1)
    with pytest.raises(Exception, match="simulated stop"):
        failing_expr = "IF(id = 2, raise_error('simulated stop'), id) AS square"
        table.upsert(spark.range(3).selectExpr("id", failing_expr), ["id"], 2)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(store.table("squares"))
        == [(0, 0), (1, 1), (2, 2)]
    )

    table.upsert(spark.range(2, 4).selectExpr("id", "id * id AS square"), ["id"], 2)
    assert collect_sorted_rows(store.table("squares")) == [
        (0, 0),
        (1, 1),
        (2, 4),
        (3, 9),
    ]


def test_retention_deletes_only_versions_written_by_current_job(spark, tmp_path, store):
    schema = build_schema(id=BIGINT)
    VersionedTable(store, "numbers", schema).write(spark.range(1), 1)
    table = VersionedTable(store, "numbers", schema)
    for version in range(2, 4 + MAX_RETAINED_VERSIONS):
        table.write(spark.range(1), version)
    remaining_dirs = sorted(
        path.name for path in (tmp_path / "store" / "numbers").iterdir()
    )
    assert remaining_dirs == [
        "v1",
        *(f"v{version}" for version in range(4, 4 + MAX_RETAINED_VERSIONS)),
    ]


def create_parity_partitioned_table(store):
    return Ledger(
        store, "numbers", build_schema(id=BIGINT), ["id"], col("id") % 2, max_pieces=2
    )


def test_log_structured_table_compacts_only_full_buckets(spark, tmp_path, store):
    create_parity_partitioned_table(store).add(spark.range(2), 1, {0, 1})
    table = create_parity_partitioned_table(store)
    for run in (2, 3, 3, 4, 5, 6):
        assert collect_sorted_rows(
            table.add(spark.range(2 * run, 2 * run + 1), run, {0})
        ) == [(2 * run,)]
    table.publish(6)
    for df in (table.read(6), store.table("numbers")):
        assert sorted(row.id for row in df.collect()) == [0, 1, 4, 6, 8, 10, 12]
    assert len(table.read(6, {0}).inputFiles()) == 2
    assert table.read(5).count() == 6
    remaining_dirs = sorted(
        path.name for path in (tmp_path / "store" / "numbers_ledger").iterdir()
    )
    assert remaining_dirs == ["run=1", "run=5", "run=6"]


def test_compaction_with_empty_output_still_replaces_old_segments(spark, store):
    table = create_parity_partitioned_table(store)
    for run in (1, 2, 3):
        table.add(
            spark.range(2 * run, 2 * run + 1), run, {0}, lambda df: df.filter("id < 0")
        )
    assert collect_sorted_rows(table.read(3)) == [(6,)]
