"""Tests for keyed tables, including which range partitions a merge rewrites or preserves."""

import shutil
import statistics
import time
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin import Folder, read_key_range
from freshjoin.errors import (
    AlreadyExistsError,
    DamagedTableError,
    NotLoadedError,
    OutOfDateError,
)
from freshjoin.operators.changed_keys import BROADCAST_LIMIT_SETTING
from freshjoin.sources.layout import (
    RANGE_BYTES,
    GROWTH_FACTOR,
    check_extract,
    fit_extract,
    choose_range_count,
)
from freshjoin.sources.table import KeyedTable
from tests.helpers import (
    SimulatedFailure,
    assert_rows_equal,
    list_parquet_files,
    create_df,
    get_executed_plan,
    collect_rows,
    collect_stage_metrics,
    stop,
)

ROW_SCHEMA = "id bigint, v string"
INITIAL_ROWS = {n: "old" for n in range(100)}
KEY_STRATEGY = st.integers(-5, 5) | st.integers(-(2**63), 2**63 - 1)
ROWS_STRATEGY = st.dictionaries(
    KEY_STRATEGY, st.sampled_from([None, "a", "b"]), min_size=6, max_size=20
)


@pytest.fixture
def table(spark, root, namespace):
    extract = check_extract(
        create_df(spark, ROW_SCHEMA, INITIAL_ROWS.items()), "id", ranges=4
    )
    return KeyedTable.load(root / "t", extract, f"{namespace}.t")


def count_rows_per_range(extract) -> Counter:
    range_ids_df = extract.rows.selectExpr(
        f"{extract.layout.range_of(extract.rows.columns)} AS n"
    )
    return Counter(dict(range_ids_df.groupBy("n").count().collect()))


def test_upsert_rewrites_only_affected_partitions(spark, table, any_batch_size):
    files_before = list_parquet_files(table.files.folder)
    table.read_by_name().count()
    batch = {99: None, 160: "new"}
    result = table.upsert(create_df(spark, ROW_SCHEMA, batch.items()))

    assert (len(result.ranges), result.rows_written, result.rows_removed) == (2, 2, 1)
    rewritten_partitions = {
        path.split("/")[0]
        for path in files_before - list_parquet_files(table.files.folder)
    }
    assert rewritten_partitions == {f"_range={result.ranges[0]}"}
    assert_rows_equal(table.read(), (INITIAL_ROWS | batch).items())
    assert_rows_equal(table.read_by_name(), (INITIAL_ROWS | batch).items())


def test_deleting_all_rows_in_partition_clears_stored_data(
    spark, table, any_batch_size
):
    table.replace(table.locate(spark.range(10, 100)), create_df(spark, ROW_SCHEMA))
    stored_df = spark.read.parquet(table.files.folder.path)
    assert_rows_equal(stored_df.select("id"), zip(range(10)))
    assert table.read_by_name().count() == 10


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(loaded=ROWS_STRATEGY, changes=ROWS_STRATEGY)
def test_merge_matches_dict_update_semantics(spark, tmp_path_factory, loaded, changes):
    table_folder = Folder(spark, tmp_path_factory.mktemp("table"))
    table = KeyedTable.load(
        table_folder,
        check_extract(create_df(spark, ROW_SCHEMA, loaded.items()), "id", ranges=3),
    )
    batch_df = create_df(spark, ROW_SCHEMA, changes.items())
    table.replace(table.locate(batch_df), batch_df.filter("v IS NOT NULL"))
    deleted_keys = {key for key, value in changes.items() if value is None}
    assert_rows_equal(
        table.read(),
        [row for row in (loaded | changes).items() if row[0] not in deleted_keys],
    )


def test_merge_keeps_files_sorted_by_key(spark, table, any_batch_size):
    table.upsert(
        create_df(spark, ROW_SCHEMA, [(key, "new") for key in range(120, 0, -7)])
    )
    for path in list_parquet_files(table.files.folder):
        keys = pq.ParquetFile(f"{table.files.folder}/{path}").read()["id"].to_pylist()
        assert keys == sorted(keys)


def test_load_and_merge_compress_random_strings(spark, root):
    df = spark.range(20_000).selectExpr("id", "uuid() AS v")
    table = KeyedTable.load(root, check_extract(df, "id"))
    assert table.files.size() < 25 * 20_000
    table.upsert(df.filter("id % 1000 = 0"))
    assert table.files.size() < 25 * 20_000


def test_empty_batch_leaves_files_unchanged(spark, table):
    files_before = list_parquet_files(table.home)
    assert not table.upsert(create_df(spark, ROW_SCHEMA)).ranges
    assert list_parquet_files(table.home) == files_before


def test_out_of_scope_row_fails_merge_without_modifying_table(
    spark, table, any_batch_size
):
    with pytest.raises(Exception, match="outside the ranges"):
        table.replace(
            table.locate(spark.range(1)), create_df(spark, ROW_SCHEMA, [(99, "stray")])
        )
    assert_rows_equal(table.read(), INITIAL_ROWS.items())


def simulate_interrupted_merge(spark, table, monkeypatch):
    """Set up two files in the first partition and fail a merge just before it replaces them."""
    table.upsert(create_df(spark, ROW_SCHEMA, [(1, "old")]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("freshjoin.sources.ranges.Observation", stop)
        table.upsert(create_df(spark, ROW_SCHEMA, [(0, "new")]))
    time.sleep(0.05)
    return Path(table.files.folder.path) / "_range=0"


def lose_a_file(folder):
    max(folder.glob("*.parquet"), key=lambda file: file.stat().st_size).unlink()


@pytest.mark.parametrize("damage", [shutil.rmtree, lose_a_file])
def test_partially_overwritten_partition_raises_error(
    spark, table, monkeypatch, damage
):
    partition_dir = simulate_interrupted_merge(spark, table, monkeypatch)
    assert_rows_equal(table.read(), INITIAL_ROWS.items())
    damage(partition_dir)
    for operation in (KeyedTable.recover, KeyedTable.read, KeyedTable.read_by_name):
        with pytest.raises(DamagedTableError):
            operation(KeyedTable(table.home))


@pytest.mark.parametrize("damage", [shutil.rmtree, lose_a_file])
def test_interrupted_merge_is_replayed_when_renames_are_not_atomic(
    spark, table, monkeypatch, damage
):
    monkeypatch.setattr("freshjoin.sources.folder.DEFAULT_ATOMIC_SCHEMES", "hdfs")
    damage(simulate_interrupted_merge(spark, table, monkeypatch))
    with pytest.raises(DamagedTableError):
        table.read()
    KeyedTable(table.home).upsert(create_df(spark, ROW_SCHEMA, [(99, "new")]))
    assert_rows_equal(
        table.read_by_name(), (INITIAL_ROWS | {0: "new", 99: "new"}).items()
    )
    assert len(table.retired_folders()) == 1


def test_query_by_name_excludes_internal_columns(spark, table):
    assert spark.sql(f"SELECT * FROM {table.name}").columns == ["id", "v"]


@pytest.mark.parametrize(
    ("low", "high", "ranges"),
    [
        (30, 40, 1),
        (90, None, 4),
        (None, 5, 3),
        (150, 170, 1),
        (10**12, None, 2),
        (40, 10, 0),
    ],
)
def test_read_key_range_prunes_partitions(spark, table, low, high, ranges):
    new_rows = {160: "near", 10**12 + 7: "far", -60: "below"}
    table.upsert(create_df(spark, ROW_SCHEMA, new_rows.items()))
    result_df = read_key_range(spark, table.name, "id", low, high)
    key_range = range(-100 if low is None else low, 2**62 if high is None else high)
    assert_rows_equal(
        result_df,
        [row for row in (INITIAL_ROWS | new_rows).items() if row[0] in key_range],
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) == ranges


def test_query_tail_uses_partition_filters(table):
    tail_df = table.query_tail("98")
    assert [row.id for row in tail_df.collect()] == [98, 99]
    assert (
        "_range"
        in get_executed_plan(tail_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_keys_are_broadcast_only_below_the_limit(spark, table, without_broadcasts):
    scope = table.locate(spark.range(5))
    assert not scope.small
    assert "Broadcast" not in get_executed_plan(
        table.matching(table.read(scope), scope)
    )


@pytest.fixture
def room_for_200_keys(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "8000")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_dense_keys_are_merged_without_shuffling_stored_rows(
    spark, root, room_for_200_keys
):
    initial_rows = dict.fromkeys([*range(-2_000, 2_000), -(2**63), 2**63 - 1], "old")
    batch = dict.fromkeys([*range(-2_100, 2_100, 7), 1 - 2**63, 2**63 - 1], "new")
    table = KeyedTable.load(
        root,
        check_extract(
            create_df(spark, ROW_SCHEMA, initial_rows.items()), "id", ranges=4
        ),
    )
    stages = collect_stage_metrics(
        spark, lambda: table.upsert(create_df(spark, ROW_SCHEMA, batch.items()))
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(batch)
    assert_rows_equal(table.read(), (initial_rows | batch).items())


def test_keys_too_sparse_for_bitmasks_are_not_broadcast(
    spark, table, room_for_200_keys
):
    assert not table.locate(spark.range(0, 64_000, 64)).small


def test_insert_missing_does_not_rewrite_existing_files(spark, table, any_batch_size):
    files_before = list_parquet_files(table.home)
    for _ in range(2):
        table.insert_missing(
            create_df(spark, ROW_SCHEMA, [(1, "ignored"), (100, "new"), (100, "new")])
        )
    assert files_before < list_parquet_files(table.home)
    assert_rows_equal(table.read(), (INITIAL_ROWS | {100: "new"}).items())


def test_updating_clustering_column_moves_row_between_partitions(
    spark, root, any_batch_size
):
    schema = "row_id bigint, id bigint"
    initial_rows = {n: 7 if n % 3 == 0 else n for n in range(300)}
    df = create_df(spark, schema, initial_rows.items())
    table = KeyedTable.load(
        root, check_extract(df, "row_id", cluster_on="id", ranges=6)
    )
    assert table.layout.hot == (7,)

    updates = {0: 299, 1: 7, 2: None, 400: 7}
    table.upsert(create_df(spark, schema, updates.items()))
    assert_rows_equal(table.read(), (initial_rows | updates).items())


def test_composite_keys_and_complex_types_round_trip(
    spark, tmp_path, namespace, any_batch_size
):
    payload_schema = "`a b` decimal(9, 3), m map<string, array<int>>, s struct<x: int>"
    schema = f"name string, day date, {payload_schema}"
    day = date(2025, 1, 1)
    unchanged_row = ("a", day, Decimal("1.500"), {"k": [None, 1]}, {"x": None})
    updates = [("A", day, None, {}, None), ("b", day, Decimal("0.001"), None, {"x": 1})]
    initial_df = create_df(
        spark,
        schema,
        [unchanged_row, ("A", day, Decimal("2.000"), {"k": []}, {"x": 2})],
    )
    table_folder = Folder(spark, tmp_path / "it's [an] odd {place} 100%")

    table = KeyedTable.load(
        table_folder, check_extract(initial_df, ["name", "day"]), f"{namespace}.t"
    )
    KeyedTable(table_folder).upsert(create_df(spark, schema, updates))
    assert table.read_by_name().orderBy("name").collect() == (
        create_df(spark, schema, [unchanged_row, *updates]).orderBy("name").collect()
    )
    assert table.read().count() == 3


def test_reload_updates_catalog_entry_and_retains_old_files(spark, table):
    old_files = list_parquet_files(table.load_folder)
    extract = check_extract(create_df(spark, ROW_SCHEMA, [(1, "x")]), "id")
    reloaded_table = KeyedTable.load(table.home, extract, table.name)

    assert_rows_equal(reloaded_table.read_by_name(), [(1, "x")])
    assert [folder.path for folder in reloaded_table.retired_folders()] == [
        table.load_folder.path
    ]
    assert list_parquet_files(table.load_folder) == old_files
    with pytest.raises(OutOfDateError):
        table.upsert(create_df(spark, ROW_SCHEMA, [(1, "lost")]))


def test_failed_load_leaves_table_unchanged(spark, table):
    failing_df = spark.range(10).selectExpr(
        "id", "IF(id = 7, raise_error('unreadable'), 'x') AS v"
    )
    with pytest.raises(Exception, match="unreadable"):
        KeyedTable.load(table.home, check_extract(failing_df, "id"), table.name)
    assert collect_rows(KeyedTable(table.home).read()) == Counter(INITIAL_ROWS.items())


def test_load_rejects_name_registered_to_another_folder(spark, root, table):
    with pytest.raises(AlreadyExistsError):
        KeyedTable.load(
            root / "other",
            check_extract(create_df(spark, ROW_SCHEMA), "id"),
            table.name,
        )
    assert not (root / "other").exists()
    assert table.read_by_name().count() == len(INITIAL_ROWS)


def test_opening_table_before_initial_load_raises_error(root):
    with pytest.raises(NotLoadedError):
        KeyedTable(root)


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "id DIV 100 * 10000 + id % 100",
        "IF(id % 50 = 0, id * 1000003 + 1000000000000, id)",
        "IF(id % 3 = 0, id, id * 1000003)",
        "CAST(id AS STRING)",
    ],
    ids=["dense", "runs with gaps", "far outliers", "a dense third", "text"],
)
def test_layout_is_balanced_and_bounded_across_key_distributions(spark, key):
    row_counts = count_rows_per_range(
        fit_extract(spark.range(20_000).selectExpr(f"{key} AS k"), "k", ranges=20)
    )
    max_ordered_ranges = 20 * GROWTH_FACTOR
    max_overflow_ranges = 20 * GROWTH_FACTOR
    assert len(row_counts) <= max_ordered_ranges + max_overflow_ranges
    assert max(row_counts.values()) < 2 * 20_000 / 20


def test_hot_key_is_split_across_dedicated_partitions(spark):
    df = spark.range(21_000).selectExpr("id AS row_id", "IF(id % 3 = 0, 17, id) AS id")
    row_counts = count_rows_per_range(
        fit_extract(df, "row_id", cluster_on="id", ranges=21)
    )
    assert max(row_counts.values()) < 2 * 21_000 / 21


def test_nulls_and_one_percent_hot_key_are_split_across_partitions(spark):
    key_expr = "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 17 ELSE id END AS id"
    df = spark.range(400_000).selectExpr("id AS row_id", key_expr)
    row_counts = count_rows_per_range(
        fit_extract(df, "row_id", cluster_on="id", ranges=2_000)
    )
    assert max(row_counts.values()) < 2 * statistics.median(row_counts.values())


def test_partition_size_is_capped_at_target_bytes():
    assert [
        choose_range_count(num_rows, row_bytes=100) for num_rows in (0, 10**7)
    ] == [1, 50]
    for num_rows in (10**10, 10**11, 10**12):
        assert 100 * num_rows / choose_range_count(
            num_rows, row_bytes=100
        ) == pytest.approx(RANGE_BYTES, 0.01)
