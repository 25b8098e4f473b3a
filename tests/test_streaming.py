"""Tests that streaming results are independent of batch boundaries, replays and late data."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from freshjoin.operators.changes import get_current_rows
from freshjoin.operators.history import TrackedTable
from freshjoin.operators.joins import join_sides
from freshjoin.plans.join_feed import publish_daily_changes
from freshjoin.queries.dataset import Dataset
from freshjoin.sources.feed import ChangeFeed
from freshjoin.sources.layout import check_extract
from freshjoin.sources.table import KeyedTable
from freshjoin.streaming.drain import drain, drain_streams
from freshjoin.streaming.joins import join_change_stream
from freshjoin.streaming.monitors import ChangeRate, PartnerWait, log_arrivals
from freshjoin.streaming.replica import Replica
from freshjoin.streaming.upserts import LatestRows, upsert_deliveries
from tests.helpers import (
    FEED_DDL,
    START_TIME,
    SimulatedFailure,
    assert_rows_equal,
    change,
    list_parquet_files,
    create_df,
    write_parquet_file,
    collect_rows,
    stop,
)

ROW_SCHEMA = "id bigint, n int"
ROW_FEED_SCHEMA = f"{ROW_SCHEMA}, {FEED_DDL}"
FIRST_BATCH_FILTER = "_commit_version % 2 = 0 AND _commit_timestamp < '2025-03-15'"


@pytest.fixture
def inbox(root):
    return root / "inbox"


@pytest.fixture
def table(spark, root):
    return KeyedTable.load(
        root / "t", check_extract(create_df(spark, ROW_SCHEMA, [(1, 0), (2, 0)]), "id")
    )


def stream_of(folder):
    return folder.stream(folder.read().schema)


def test_failed_batch_is_retried_with_same_batch_id(root, inbox):
    write_parquet_file(inbox, ROW_SCHEMA, [(1, 1)])
    with pytest.raises(SimulatedFailure):
        drain(stream_of(inbox), root / "progress", stop)
    write_parquet_file(inbox, ROW_SCHEMA, [(2, 2), (3, 3)])
    batch_counts = drain(
        stream_of(inbox), root / "progress", lambda df, batch_id: (batch_id, df.count())
    )
    assert batch_counts == [(0, 1), (1, 2)]


def test_drain_streams_commits_only_after_handler_succeeds(root):
    def drain_all(handler):
        return drain_streams(
            {n: (stream_of(root / n), root / f"{n}_done") for n in "abc"}, handler
        )

    for name in "abc":
        write_parquet_file(root / name, ROW_SCHEMA, [(1, 1)])
    with pytest.raises(SimulatedFailure):
        drain_all(stop)
    assert drain_all(list) == [["a", "b", "c"]]
    write_parquet_file(root / "b", ROW_SCHEMA, [(2, 2)])
    assert drain_all(list) == [["b"]]
    assert drain_all(list) == []


def test_log_arrivals_logs_only_new_files_regardless_of_mtime(root, inbox):
    write_parquet_file(inbox, ROW_SCHEMA, [(1, 1), (1, 1)])
    log_arrivals(stream_of(inbox), root / "log")
    log_arrivals(stream_of(inbox), root / "log")
    late_file = write_parquet_file(inbox, ROW_SCHEMA, [(2, 2)])
    old_mtime = late_file.stat().st_mtime - timedelta(days=365).total_seconds()
    os.utime(late_file, (old_mtime, old_mtime))
    assert_rows_equal(
        log_arrivals(stream_of(inbox), root / "log"), [(1, 1, 1), (1, 1, 1), (3, 2, 2)]
    )


def test_late_change_does_not_override_newer_update_or_delete(table, inbox):
    write_parquet_file(
        inbox,
        ROW_FEED_SCHEMA,
        [change((1, 5), "update_postimage", 5), change((2, 0), "delete", 5)],
    )
    Replica(table).follow(ChangeFeed(inbox))
    write_parquet_file(
        inbox,
        ROW_FEED_SCHEMA,
        [change((key, 3), "update_postimage", 3) for key in (1, 2, 3)],
    )
    write_parquet_file(inbox, ROW_FEED_SCHEMA, [change((9, 9), "delete", 4)])
    Replica(KeyedTable(table.home)).follow(ChangeFeed(inbox), files_per_batch=1)
    assert_rows_equal(table.read(), [(1, 5), (3, 3)])


def test_upsert_deliveries_handles_out_of_order_and_duplicate_rows(table, inbox):
    raw_schema = "seq bigint, delivery int, id bigint, n string"
    newer_rows = [(1, 3, 1, "3"), (2, 3, 2, "x")]
    older_rows = [(9, 2, 1, "2"), (8, 2, 2, "2")]
    for batch in (newer_rows, older_rows + newer_rows):
        write_parquet_file(inbox, raw_schema, batch)
        quarantine = upsert_deliveries(table, stream_of(inbox))
    assert_rows_equal(table.read(), [(1, 3), (2, 2)])
    assert_rows_equal(
        quarantine.read(), [(2, 3, 2, "x", "bad_n", batch_id) for batch_id in (0, 1)]
    )


def test_latest_rows_with_composite_key_quarantines_null_keys(root, inbox):
    schema = "user bigint, kind string, at int"
    first_batch = [(1, "a", 5), (1, "A", None), (None, "a", 1)]
    second_batch = [(1, "a", 4), (1, "A", 1), (1, None, 2)]
    for batch in (first_batch, second_batch):
        write_parquet_file(inbox, schema, batch)
        latest = LatestRows(root, ["user", "kind"], ["at"])
        latest.update(stream_of(inbox))
    assert_rows_equal(latest.read(), [(1, "a", 5), (1, "A", 1)])
    assert_rows_equal(latest.quarantine.read(), [(None, "a", 1, 0), (1, None, 2, 1)])


def test_table_is_repartitioned_after_outgrowing_initial_layout(root, inbox):
    latest = LatestRows(root, "id", ["n"])
    for batch_size in (1, 40_000):
        write_parquet_file(
            inbox, ROW_SCHEMA, [(key, batch_size) for key in range(batch_size)]
        )
        latest.update(stream_of(inbox))
    table = KeyedTable(root / "latest")
    assert_rows_equal(table.read().groupBy("n").count(), [(40_000, 40_000)])
    assert len(table.locate(table.read().filter("id < 1000")).ranges) == 1


def test_hourly_counts_include_late_rows_and_ignore_duplicates(root, inbox):
    first_batch = [change((1, 1), "insert", 2), change((1, 1), "delete", 6_000)]
    for batch in (first_batch, [*first_batch, change((2, 2), "insert", 3)]):
        write_parquet_file(inbox, ROW_FEED_SCHEMA, batch)
        ChangeRate(root, "id").update([stream_of(inbox)])
    hour_offset_expr = (
        f"(unix_seconds(hour_start) - {int(START_TIME.timestamp())}) DIV 3600"
    )
    counts_df = (
        ChangeRate(root, "id")
        .read()
        .selectExpr(hour_offset_expr, "inserted", "updated", "deleted")
    )
    assert_rows_equal(counts_df, [(0, 2, 0, 0), (100, 0, 0, 1)])


def test_deduplication_state_is_partitioned_by_hour(root, inbox):
    for hours in ([0], [1, 2, 8]):
        write_parquet_file(
            inbox,
            ROW_FEED_SCHEMA,
            [change((1, 1), "insert", 60 * hour) for hour in hours],
        )
        ChangeRate(root, "id").update([stream_of(inbox)])
    assert len(KeyedTable(root / "seen").files.stored()) == 4


def test_pending_key_is_matched_after_restart(spark, root):
    input_folders = [root / "first", root / "second"]
    write_parquet_file(
        input_folders[0],
        ROW_FEED_SCHEMA,
        [change((key, 0), "insert", 2) for key in (1, 2, 3)],
    )
    for batch in ([], [change((2, 0), "insert", 600_002)]):
        write_parquet_file(input_folders[1], ROW_FEED_SCHEMA, batch)
        PartnerWait(root, "id").update(*map(stream_of, input_folders))
    wait_times_df = PartnerWait(root, "id").read(
        [create_df(spark, ROW_SCHEMA, [(1, 0)])]
    )
    assert_rows_equal(
        wait_times_df.select("id", "wait_seconds"), [(2, 36_000_000), (3, None)]
    )


def test_join_replica_syncs_from_join_change_feed(spark, root, sample_dir):
    tables = Dataset(spark, sample_dir).tracked("table1", "table2")
    initial_df = join_sides([table.load for table in tables], "id")
    replica_table = KeyedTable.load(root / "copy", check_extract(initial_df, "id"))
    partial_tables = [
        TrackedTable(load_df, feed_df.filter(FIRST_BATCH_FILTER))
        for load_df, feed_df in tables
    ]
    published_files = []
    for input_tables in (partial_tables, tables, tables):
        Replica(replica_table).follow(
            publish_daily_changes(input_tables, "id", root / "feed")
        )
        published_files.append(list_parquet_files(root / "feed"))
    assert published_files[0] < published_files[1] == published_files[2]
    expected_df = join_sides([get_current_rows(*table, "id") for table in tables], "id")
    assert collect_rows(replica_table.read()) == collect_rows(expected_df)


def test_stream_join_writes_changes_exactly_once_across_runs_and_replays(spark, root):
    schema = f"id bigint, n int, {FEED_DDL}"
    inbox = (root / "inbox").create()
    static_df = create_df(spark, "id bigint, m int", [(1, 10), (2, 20)])

    def run_join():
        stream_df = inbox.stream(create_df(spark, schema).schema)
        return join_change_stream(stream_df, static_df, "id", root, feed_first=True)

    assert_rows_equal(run_join(), [])
    write_parquet_file(
        inbox, schema, [change((1, 1), "insert", 2), change((3, 1), "insert", 2)]
    )
    assert_rows_equal(run_join(), [(1, 1, 10)])
    write_parquet_file(
        inbox,
        schema,
        [change((2, 0), "update_preimage", 3), change((2, 2), "delete", 4)],
    )
    assert_rows_equal(run_join(), [(1, 1, 10), (2, 2, 20)])
    # Simulate a failure after the write but before the checkpoint commit.
    for filename in ("1", ".1.crc"):
        Path(root.path, "progress/commits", filename).unlink()
    assert_rows_equal(run_join(), [(1, 1, 10), (2, 2, 20)])
