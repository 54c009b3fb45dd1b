import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from cropmart.storage import scratch
from cropmart.storage.inputs import read_table
from cropmart.storage.warehouse import Warehouse, WriteConflict
from cropmart.tables import DATA_DICTIONARY, Table
from tests.support import frame, to_sorted_tuples, write_inputs

NOTES = Table("notes", {"id": "int", "text": "string", "origin": "string"}, key=("id",))
YEARLY = Table("yearly", {"year": "int", "text": "string"}, split_by="year")


def overwrite_table(warehouse, table, rows):
    with warehouse.transaction() as txn:
        txn.replace(table, frame(warehouse.spark, table, rows))


def test_upsert_writes_nulls_and_preserves_keep_columns_and_unmatched_rows(
    spark, warehouse
):
    overwrite_table(
        warehouse, NOTES, [(1, "stays", "old"), (2, "goes", "old"), (3, "goes", None)]
    )
    updates_df = frame(
        spark, NOTES, [(2, None, None), (3, "new", "new"), (4, "new", "new")]
    )
    with warehouse.transaction() as txn:
        txn.upsert(NOTES, updates_df, keep=["origin"])
    expected = [
        (1, "stays", "old"),
        (2, None, "old"),
        (3, "new", None),
        (4, "new", "new"),
    ]
    assert to_sorted_tuples(warehouse.read(NOTES)) == expected


def test_replace_slices_clears_empty_slices_and_skips_unaffected_partitions(
    spark, warehouse
):
    overwrite_table(
        warehouse, YEARLY, [(year, "old") for year in (None, 2020, 2021, 2022, 2023)]
    )
    layout_before = warehouse.layout(YEARLY)
    updates_df = frame(spark, YEARLY, [(2021, "new"), (2023, "stray")])
    slices_df = frame(spark, YEARLY, [(2021,), (2022,)])
    with warehouse.transaction() as txn:
        txn.replace_slices(YEARLY, updates_df, slices_df)
    expected = [
        (None, "old"),
        (2020, "old"),
        (2021, "new"),
        (2023, "old"),
        (2023, "stray"),
    ]
    assert to_sorted_tuples(warehouse.read(YEARLY)) == expected
    assert {
        partition
        for partition, folders in warehouse.layout(YEARLY).items()
        if folders == layout_before[partition]
    } == {"none", "2020"}


def test_appends_are_compacted_without_losing_or_duplicating_rows(spark, warehouse):
    for n in range(11):
        with warehouse.transaction() as txn:
            txn.append(NOTES, frame(spark, NOTES, [(n,)]), merge_every=3)
    assert len(warehouse.folders(NOTES)) == 3
    assert to_sorted_tuples(warehouse.read(NOTES), "id") == [(n,) for n in range(11)]


def test_failed_write_aborts_entire_transaction(spark, warehouse):
    overwrite_table(warehouse, NOTES, [(1, "before")])
    with pytest.raises(Exception, match="broken"), warehouse.transaction() as txn:
        txn.replace(NOTES, frame(spark, NOTES, [(1, "after")]))
        assert to_sorted_tuples(txn.read(NOTES), "text") == [("after",)]
        txn.replace(
            YEARLY,
            frame(spark, YEARLY, [(1, "x")]).withColumn("text", raise_error("broken")),
        )
    reopened = Warehouse(spark, warehouse.root)
    assert to_sorted_tuples(reopened.read(NOTES), "text") == [("before",)]
    assert not reopened.has(YEARLY)


def test_concurrent_writes_conflict_only_on_same_table_or_bucket_count_mismatch(
    spark, warehouse
):
    second_writer, third_writer, fourth_writer = (
        Warehouse(spark, warehouse.root, buckets) for buckets in (4, 4, 5)
    )
    overwrite_table(warehouse, NOTES, [(1, "first")])
    overwrite_table(second_writer, YEARLY, [(2020, "second")])
    with pytest.raises(WriteConflict, match="notes"):
        overwrite_table(third_writer, NOTES, [(1, "third")])
    with pytest.raises(WriteConflict, match="buckets"):
        overwrite_table(fourth_writer, DATA_DICTIONARY, [])
    reopened = Warehouse(spark, warehouse.root)
    assert [
        to_sorted_tuples(reopened.read(table), "text") for table in (NOTES, YEARLY)
    ] == [[("first",)], [("second",)]]


def test_reads_are_snapshot_isolated_and_warehouse_copy_is_self_contained(
    spark, warehouse, tmp_path
):
    overwrite_table(warehouse, NOTES, [(1, "old")])
    snapshot_df = warehouse.read(NOTES)
    old_folders = warehouse.folders(NOTES)
    overwrite_table(warehouse, NOTES, [(1, "new")])
    overwrite_table(warehouse, YEARLY, [(2020, "split")])
    assert warehouse.superseded_folders() == old_folders
    assert to_sorted_tuples(snapshot_df, "text") == [("old",)]
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    assert all("/copy/" in folder for folder in warehouse_copy.folders(NOTES))
    assert to_sorted_tuples(warehouse_copy.read(NOTES), "text") == [("new",)]


def test_read_table_distinguishes_missing_from_empty_warehouse_table(spark, warehouse):
    overwrite_table(warehouse, NOTES, [])
    assert to_sorted_tuples(read_table(spark, warehouse.root, NOTES)) == []
    with pytest.raises(FileNotFoundError, match="yearly"):
        read_table(spark, warehouse.root, YEARLY)


def test_attached_files_are_never_modified(spark, warehouse, tmp_path):
    file = (
        Path(
            write_inputs(tmp_path / "inputs", {YEARLY: [(2020, "old"), (2021, "old")]})
        )
        / "yearly.parquet"
    )
    original_bytes = file.read_bytes()
    updates_df = frame(spark, YEARLY, [(2021, "new")])
    with warehouse.transaction() as txn:
        txn.attach(YEARLY, [str(file)])
    with warehouse.transaction() as txn:
        txn.replace_slices(YEARLY, updates_df, updates_df)
    assert to_sorted_tuples(warehouse.read(YEARLY)) == [(2020, "old"), (2021, "new")]
    assert file.read_bytes() == original_bytes


def test_scratch_scope_removes_only_its_own_tables(spark):
    root = Path(scratch.get_checkpoint_root(spark))
    outer_df = scratch.materialize(spark.range(3), "lasting")
    paths_before = set(root.iterdir())
    with scratch.scratch_scope(spark):
        assert scratch.materialize(spark.range(2), "brief").count() == 2
    assert set(root.iterdir()) == paths_before
    assert outer_df.count() == 3
