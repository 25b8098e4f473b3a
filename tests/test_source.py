"""Tests for source upserts, change data capture and recovery from interrupted writes."""

import json

import pytest
from pyspark.sql import functions as F

from freshjoin import Source, increment
from freshjoin.errors import (
    ConfigurationError,
    InvalidJoinError,
    InvalidRowsError,
    OutOfDateError,
)
from freshjoin.operators.changes import get_current_rows
from freshjoin.plans.restore import restore_source
from freshjoin.plans.strict import merge_valid_deliveries
from freshjoin.sources.feed import PublishedFeed
from freshjoin.sources.layout import check_extract
from tests.helpers import (
    SimulatedFailure,
    assert_rows_equal,
    list_parquet_files,
    create_df,
    collect_rows,
    stop,
)

ROW_SCHEMA = "id bigint, n int"
RAW_SCHEMA = "seq bigint, delivery int, id bigint, n string"
INITIAL_ROWS = [(1, 10), (2, 20)]
DELIVERIES = [
    (1, 2, 1, "11"),
    (2, 2, 3, "30"),
    (3, 2, 4, "x"),
    (4, 3, None, "1"),
    (5, 4, 3, "31"),
]
EXPECTED_CHANGES = [
    (1, 10, "update_preimage", 2),
    (1, 11, "update_postimage", 2),
    (3, 30, "insert", 2),
    (3, 30, "update_preimage", 4),
    (3, 31, "update_postimage", 4),
]


@pytest.fixture
def source(spark, root):
    loaded_source = Source.load(
        root / "side", check_extract(create_df(spark, ROW_SCHEMA, INITIAL_ROWS), "id")
    )
    loaded_source.enable_capture()
    return loaded_source


@pytest.fixture
def raw(spark):
    return create_df(spark, RAW_SCHEMA, DELIVERIES)


def assert_all_deliveries_merged(source):
    assert_rows_equal(source.table.read(), [(1, 11), (2, 20), (3, 31)])
    assert_rows_equal(source.feed.read().drop("_commit_timestamp"), EXPECTED_CHANGES)
    assert_rows_equal(
        source.quarantine().select("seq", "reason"), [(3, "bad_n"), (4, "null_id")]
    )
    merges_df = source.history.read().filter("operation = 'merge'")
    assert_rows_equal(
        merges_df.select("version", "inserted", "updated", "rows_after"),
        [(2, 1, 1, 3), (3, 0, 0, 3), (4, 0, 1, 3)],
    )


def test_sequential_deliveries_get_distinct_commit_timestamps(spark, root, source, raw):
    for delivery in (2, 3, 4):
        increment(spark, root, "side", raw, delivery, "id")
    assert_all_deliveries_merged(source)
    assert source.feed.read().select("_commit_timestamp").distinct().count() == 2


def test_reapplying_deliveries_is_idempotent(source, raw):
    source.apply_deliveries(raw)
    files_before = list_parquet_files(source.table.home)
    source.apply_deliveries(raw)
    assert list_parquet_files(source.table.home) == files_before
    assert_all_deliveries_merged(source)


def test_retry_completes_upsert_interrupted_after_publish(source, raw):
    source.publish_deliveries(raw)
    assert_rows_equal(source.table.read(), INITIAL_ROWS)
    published_files = list_parquet_files(source.feed.location)

    Source.open(source.table.home).apply_deliveries(raw)
    assert list_parquet_files(source.feed.location) == published_files
    assert_all_deliveries_merged(source)


@pytest.mark.parametrize("recorded", [0, 1])
def test_retry_completes_upsert_interrupted_after_merge(
    source, raw, monkeypatch, recorded
):
    side_effects = iter([*[source.history.record] * recorded, stop])
    monkeypatch.setattr(
        source.history, "record", lambda *args, **kw: next(side_effects)(*args, **kw)
    )
    with pytest.raises(SimulatedFailure):
        source.apply_deliveries(raw)
    Source.open(source.table.home).apply_deliveries(raw)
    assert_all_deliveries_merged(source)


def test_batched_versions_have_increasing_commit_timestamps(source, raw):
    source.apply_deliveries(raw)
    commits = (
        source.feed.read()
        .select("_commit_timestamp", "_commit_version")
        .distinct()
        .collect()
    )
    assert [version for _, version in sorted(commits)] == [2, 4]
    assert len({timestamp for timestamp, _ in commits}) == 2


def test_upsert_rejects_out_of_order_delivery(spark, source, raw):
    source.apply_deliveries(raw, [4])
    with pytest.raises(OutOfDateError):
        source.upsert(create_df(spark, ROW_SCHEMA, [(3, 0)]), delivery=2)


def test_late_delivery_produces_same_table_as_in_order_delivery(source, raw):
    source.apply_deliveries(raw, [4])
    source.apply_deliveries(raw, [2])
    assert_rows_equal(source.table.read(), [(1, 11), (2, 20), (3, 31)])
    assert_rows_equal(
        source.quarantine().select("seq", "reason"), [(2, "superseded"), (3, "bad_n")]
    )


def test_late_rows_for_applied_delivery_create_new_version(spark, root, source, raw):
    source.apply_deliveries(raw)
    late_rows = [
        (6, 2, 7, "70"),
        (7, 2, 3, "0"),
        (0, 2, 1, "0"),
        (8, 2, 2, "21"),
        (9, 2, 8, "?"),
    ]
    for _ in range(2):
        increment(
            spark,
            root,
            "side",
            create_df(spark, RAW_SCHEMA, DELIVERIES + late_rows + late_rows),
        )
    assert_rows_equal(source.table.read(), [(1, 11), (2, 21), (3, 31), (7, 70)])
    new_changes = [
        (7, 70, "insert", 5),
        (2, 20, "update_preimage", 5),
        (2, 21, "update_postimage", 5),
    ]
    assert_rows_equal(
        source.feed.read().drop("_commit_timestamp"), EXPECTED_CHANGES + new_changes
    )
    assert_rows_equal(
        source.receipts().filter("run = 2").select("seq", "outcome"),
        [
            (6, "inserted"),
            (7, "superseded"),
            (0, "superseded"),
            (8, "updated"),
            (9, "invalid"),
        ],
    )
    (received_json,) = source.quarantine().filter("seq = 9").select("received").first()
    assert json.loads(received_json) == {"seq": 9, "delivery": 2, "id": 8, "n": "?"}


def test_receipts_from_unpublished_upsert_are_ignored(spark, source, raw, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(PublishedFeed, "publish", stop)
        source.apply_deliveries(raw)
    source.upsert(create_df(spark, ROW_SCHEMA, [(9, 90)]))
    assert_rows_equal(source.receipts(), [])
    source.apply_deliveries(raw)
    assert_rows_equal(source.table.read(), [(1, 11), (2, 20), (3, 31), (9, 90)])


def test_rejects_raw_row_with_null_delivery(spark, source):
    with pytest.raises(InvalidRowsError):
        source.apply_deliveries(create_df(spark, RAW_SCHEMA, [(1, None, 1, "1")]))


def test_delivery_is_applied_despite_version_number_collision(spark, source, raw):
    source.upsert(create_df(spark, ROW_SCHEMA, [(9, 90)]))
    for _ in range(2):
        source.apply_deliveries(raw)
        source.upsert(create_df(spark, ROW_SCHEMA, [(9, 91)]), delivery=8)
    assert_rows_equal(source.table.read(), [(1, 11), (2, 20), (3, 31), (9, 91)])
    versions_df = (
        source.history.read()
        .filter("operation = 'merge'")
        .select("version", "delivery")
    )
    assert_rows_equal(versions_df, [(2, None), (3, 2), (4, 3), (5, 4), (8, 8)])


def test_rejects_mismatched_join_column(spark, root, source, raw):
    with pytest.raises(InvalidJoinError):
        increment(spark, root, "side", raw, 2, join_col="n")


def test_change_capture_starts_when_enabled_and_persists(spark, root, raw):
    source = Source.load(
        root, check_extract(create_df(spark, ROW_SCHEMA, INITIAL_ROWS), "id")
    )
    source.apply_deliveries(raw, [2])
    files_before = list_parquet_files(source.table.home)
    source.enable_capture()
    assert list_parquet_files(source.table.home) == files_before
    assert_rows_equal(source.feed.read(), [])

    Source.open(root).apply_deliveries(raw, [4])
    assert_rows_equal(
        source.feed.read().drop("_commit_timestamp"), EXPECTED_CHANGES[3:]
    )


def test_rejected_batches_leave_table_and_feed_unchanged(spark, source, raw):
    files_before = list_parquet_files(source.table.home)
    with pytest.raises(InvalidRowsError):
        source.upsert(create_df(spark, ROW_SCHEMA, [(5, 1), (5, 2)]))
    validation_df = merge_valid_deliveries(source, raw.filter("delivery < 4"))
    assert_rows_equal(validation_df, [(2, 3, 1, 0, False, 2), (3, 1, 1, 0, False, 2)])
    assert list_parquet_files(source.table.home) == files_before


def test_table_matches_feed_for_nondeterministic_input(spark, source, any_batch_size):
    source.upsert(spark.range(50).selectExpr("id", "hash(uuid()) AS n"))
    replayed_df = get_current_rows(
        create_df(spark, ROW_SCHEMA, INITIAL_ROWS), source.feed.read(), "id"
    )
    assert collect_rows(source.table.read()) == collect_rows(replayed_df)


def test_restore_reverts_upserts_and_reloads_in_new_version(spark, source):
    source.upsert(create_df(spark, ROW_SCHEMA, [(1, 11), (3, 30)]))
    source.reload(create_df(spark, ROW_SCHEMA, [(1, 12), (3, 30), (4, 40)]))
    source.upsert(create_df(spark, ROW_SCHEMA, [(1, 13)]))

    actions_df = restore_source(source, version=2)
    assert_rows_equal(
        actions_df.select("id", "action"),
        [(1, "restore"), (2, "restore"), (4, "remove")],
    )
    assert source.feed.last_version() == 5
    assert_rows_equal(source.table.read(), [(1, 11), (2, 20), (3, 30)])
    replayed_df = get_current_rows(
        create_df(spark, ROW_SCHEMA, INITIAL_ROWS), source.feed.read(), "id"
    )
    assert collect_rows(replayed_df) == collect_rows(source.table.read())


def test_replica_rejects_upserts(spark, root, raw):
    replica = Source.load(
        root,
        check_extract(create_df(spark, ROW_SCHEMA, INITIAL_ROWS), "id"),
        upstream=root / "inbox",
    )
    with pytest.raises(ConfigurationError):
        replica.apply_deliveries(raw)


def test_each_raw_row_is_read_and_validated_once(spark, source, raw):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, "string"
    ).asNondeterministic()
    source.apply_deliveries(raw.withColumn("n", counting_udf("n")), [2, 3, 4])
    assert read_count.value == len(DELIVERIES)
    assert_all_deliveries_merged(source)
