"""Tests for catalog tables, journals and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import AlreadyExistsError, ConfigurationError
from freshjoin.sources import catalog
from freshjoin.sources.journal import Journal
from freshjoin.sources.scratch import create_scratch_folder, get_shared_folder, staged
from tests.helpers import SimulatedFailure, assert_rows_equal, list_parquet_files, stop


def test_write_to_new_folder_does_not_overwrite_existing_data(spark, root):
    catalog.write_to_new_folder(spark.range(3), root)
    files_before = list_parquet_files(root)
    with pytest.raises(AlreadyExistsError):
        catalog.write_to_new_folder(spark.range(9), root)
    assert list_parquet_files(root) == files_before


def test_register_folder_is_idempotent_and_copies_no_data(spark, root, namespace):
    df = catalog.write_to_new_folder(spark.range(5), root / "t")
    table_name = f"{namespace}.t"
    files_before = list_parquet_files(root)
    for _ in range(2):
        catalog.create_namespace(namespace, root)
        catalog.register_folder(table_name, root / "t", df.schema)
    assert list_parquet_files(root) == files_before
    assert [
        row.id for row in catalog.query_key_tail(spark, table_name, "id", 2).collect()
    ] == [2, 3, 4]


def test_replace_table_accepts_input_read_from_same_table(spark, root, namespace):
    catalog.create_namespace(namespace, root)
    original_df = catalog.replace_table(spark.range(4), f"{namespace}.t", root)
    assert_rows_equal(
        catalog.replace_table(original_df.filter("id > 1"), f"{namespace}.t", root),
        [(2,), (3,)],
    )


def test_replace_table_does_not_drop_managed_table(spark, root, namespace):
    table_name = f"{namespace}.t"
    catalog.create_namespace(namespace, root)
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(AlreadyExistsError):
        catalog.replace_table(spark.range(1), table_name, root)
    assert catalog.read_table(spark, table_name).count() == 3


def test_journal_preserves_entry_order(root):
    journal = Journal(root)
    assert journal.last() is None
    assert_rows_equal(journal.read("step int"), [])
    for number in range(11):
        journal.append({"note": f"n° {number}"})
    assert [entry["step"] for entry in Journal(root).newest_first()] == list(
        range(11, 0, -1)
    )
    assert_rows_equal(
        journal.read("step int, note string").filter("step = 11"), [(11, "n° 10")]
    )


def test_add_text_does_not_overwrite_existing_file(root):
    root.add_text("note", "first")
    with pytest.raises(AlreadyExistsError):
        root.add_text("note", "second")
    assert (root.names(), root.read_text("note")) == (["note"], "first")


def test_scratch_uses_shared_folder_and_staged_data_is_cleaned_up(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_folder(spark, "x").path).parent == shared_dir
    paths_before = set(shared_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(SimulatedFailure):
        run_concurrently(spark, [stop, lambda: results.append(spark.range(5).count())])
    assert results == [5]
