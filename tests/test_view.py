"""Tests for incremental refresh of a materialized inner join: results, rewrites and failure recovery."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from freshjoin import Chain, JoinView, Source, bootstrap, refresh
from freshjoin.errors import (
    ConfigurationError,
    InvalidJoinError,
    InvalidRowsError,
    OutOfDateError,
    SchemaMismatchError,
)
from freshjoin.plans.backlog import catch_up
from freshjoin.plans.costs import estimate_costs, refresh_or_rebuild
from freshjoin.plans.daily import refresh_by_day
from freshjoin.plans.spec import JoinSpec
from freshjoin.queries import views
from freshjoin.sources.layout import check_extract
from freshjoin.sources.synthetic import KeySpace
from freshjoin.sources.table import KeyedTable
from tests.helpers import (
    FEED_DDL,
    SimulatedFailure,
    assert_matches_sql,
    assert_rows_equal,
    change,
    list_parquet_files,
    create_df,
    write_parquet_file,
    collect_rows,
    stop,
)

LEFT = "key bigint, a int"
RIGHT = "key bigint, b int"
LEFT_FEED_SCHEMA = f"{LEFT}, {FEED_DDL}"


@pytest.fixture
def loads(spark):
    return {
        "left": create_df(spark, LEFT, [(1, 0), (2, 0), (3, 0)]),
        "right": create_df(spark, RIGHT, [(1, 0), (2, 0), (4, 0)]),
    }


@pytest.fixture
def view(spark, root, namespace, loads):
    return bootstrap(spark, root, namespace, loads, "key")


@pytest.fixture
def inbox(root):
    return root / "inbox"


@pytest.fixture
def follower(spark, root, namespace, loads, inbox):
    return bootstrap(spark, root, namespace, loads, "key", upstreams={"left": inbox})


def test_new_keys_join_only_when_present_on_both_sides(spark, root, namespace):
    key_space = KeySpace(size=10, ratio=10)
    view = bootstrap(
        spark, root, namespace, {f"table{n}": key_space.table(spark, n) for n in (1, 2)}
    )
    expected_by_step = {
        (1, 2, -1): [(9, 2, 1)],
        (2, 2, -1): [(9, 2, 2), (10, 2, 2)],
        (1, 3, 0): [(9, 2, 2), (10, 3, 2)],
        (2, 3, 0): [(9, 2, 2), (10, 3, 3), (11, 3, 3)],
    }
    for (side, batch, offset), changed_rows in expected_by_step.items():
        view.source(f"table{side}").upsert(
            key_space.change_batch(spark, side, batch, offset)
        )
        view.refresh(f"table{side}", starting_version=2)
        unchanged_rows = [(key, 1, 1) for key in range(9)]
        assert_rows_equal(
            view.read().select("id", "batch1", "batch2"), unchanged_rows + changed_rows
        )
    assert collect_rows(view.table.read_by_name()) == collect_rows(view.recompute())


def test_refresh_processes_only_requested_side_and_is_idempotent(spark, view):
    assert view.refresh("left") == []
    view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    view.source("left").upsert(create_df(spark, LEFT, [(1, 2)]))
    view.source("right").upsert(create_df(spark, RIGHT, [(1, 5), (2, 5)]))
    view.refresh("left")
    assert_rows_equal(view.read(), [(1, 2, 5), (2, 0, 0)])

    files_before = list_parquet_files(view.root)
    assert view.refresh("left") == []
    assert list_parquet_files(view.root) == files_before


def test_refresh_all_rewrites_once_and_checkpoints_each_side(spark, follower, inbox):
    write_parquet_file(
        inbox,
        LEFT_FEED_SCHEMA,
        [change((2, 0), "delete", 2), change((5, 5), "insert", 2)],
    )
    follower.source("right").upsert(create_df(spark, RIGHT, [(1, 1), (5, 6)]))
    with pytest.raises(SimulatedFailure):
        follower.refresh_all(on_merged=stop)

    assert len(follower.refresh_all()) == 1
    assert_rows_equal(follower.read(), [(1, 0, 1), (5, 5, 6)])
    assert follower.refresh("left") == follower.refresh("right") == []


def test_refresh_skips_versions_before_starting_version(spark, view):
    view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    view.source("left").upsert(create_df(spark, LEFT, [(2, 2)]))
    view.refresh("left", starting_version=3)
    assert_rows_equal(view.read(), [(1, 0, 0), (2, 2, 0)])


def test_checkpoint_takes_precedence_over_later_starting_version(spark, view):
    view.refresh("left", starting_version=2)
    view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    view.source("left").upsert(create_df(spark, LEFT, [(2, 2)]))
    view.refresh("left", starting_version=3)
    assert_rows_equal(view.read(), [(1, 1, 0), (2, 2, 0)])
    with pytest.raises(OutOfDateError):
        view.refresh("left", starting_version=1)


def test_bootstrap_rejects_root_without_atomic_renames(spark, loads):
    with pytest.raises(ConfigurationError, match="atomically"):
        bootstrap(spark, "s3a://made-up-bucket/view", "unused", loads, "key")


def test_refresh_rejects_unknown_side_or_wrong_join_key(spark, view):
    with pytest.raises(InvalidJoinError, match="unknown side"):
        refresh(spark, view.root, "middle")
    with pytest.raises(InvalidJoinError, match="joined on"):
        refresh(spark, view.root, "left", join_col="a")


@pytest.mark.parametrize(
    ("columns", "rows", "error"),
    [
        (RIGHT, [(None, 0)], InvalidRowsError),
        (RIGHT, [(1, 0), (1, 0)], InvalidRowsError),
        (LEFT, [(1, 0)], SchemaMismatchError),
    ],
    ids=["null key", "repeated key", "shared payload name"],
)
def test_bootstrap_rejects_invalid_extract_before_writing(
    spark, root, loads, columns, rows, error
):
    with pytest.raises(error):
        bootstrap(
            spark,
            root,
            "unused",
            loads | {"right": create_df(spark, columns, rows)},
            "key",
        )
    assert not root.exists()


def test_bootstrap_rejects_feed_with_mismatched_schema(spark, root, loads, inbox):
    write_parquet_file(inbox, LEFT_FEED_SCHEMA, [change((1, 1), "insert", 2)])
    with pytest.raises(SchemaMismatchError, match="'b'"):
        bootstrap(spark, root, "unused", loads, "key", upstreams={"right": inbox})


def test_bootstrap_supports_empty_loads_and_special_characters_in_root(
    spark, root, namespace
):
    loads = {"left": create_df(spark, LEFT), "right": create_df(spark, RIGHT)}
    view = bootstrap(spark, root / "my view [a] 1%", namespace, loads, "key")
    view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    view.source("right").upsert(create_df(spark, RIGHT, [(1, 2)]))
    view.refresh_all()
    assert_rows_equal(view.read(), [(1, 1, 2)])


def test_upsert_only_refresh_never_deletes_rows(follower, inbox, any_batch_size):
    write_parquet_file(
        inbox,
        LEFT_FEED_SCHEMA,
        [change((1, 7), "delete", 3), change((9, 9), "insert", 3)],
    )
    follower.refresh("left", keep_deleted=True)
    write_parquet_file(
        inbox,
        LEFT_FEED_SCHEMA,
        [change((1, 6), "update_postimage", 2), change((4, 4), "insert", 2)],
    )
    follower.refresh("left", keep_deleted=True)
    assert_rows_equal(follower.read(), [(1, 7, 0), (2, 0, 0), (4, 4, 0)])


def test_refresh_replays_batch_after_failure_before_checkpoint(spark, follower, inbox):
    write_parquet_file(
        inbox,
        LEFT_FEED_SCHEMA,
        [change((1, 1), "update_postimage", 2), change((2, 0), "delete", 2)],
    )
    with pytest.raises(SimulatedFailure):
        follower.refresh("left", on_merged=stop)
    assert_rows_equal(follower.read(), [(1, 1, 0)])

    write_parquet_file(inbox, LEFT_FEED_SCHEMA, [change((2, 2), "insert", 3)])
    reopened_view = JoinView.open(follower.root)
    assert len(reopened_view.refresh("left")) == 2
    assert_rows_equal(reopened_view.read(), [(1, 1, 0), (2, 2, 0)])


def test_refresh_first_recovers_interrupted_upsert_on_other_side(spark, view):
    raw_df = create_df(spark, f"seq int, delivery int, {RIGHT}", [(1, 2, 1, 5)])
    view.source("right").publish_deliveries(raw_df)
    view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    view.refresh("right")
    view.refresh("left")
    assert_rows_equal(view.read(), [(1, 1, 5), (2, 0, 0)])


def test_preview_does_not_modify_view_or_checkpoint(follower, inbox):
    write_parquet_file(
        inbox, LEFT_FEED_SCHEMA, [change((key, 9), "insert", 2) for key in (1, 2, 3, 4)]
    )
    files_before = list_parquet_files(follower.root)
    expected = [(2, 9, 0, (2, 0, 0), "update"), (4, 9, 0, None, "insert")]
    assert_rows_equal(follower.preview("left", bound=2), expected)
    assert list_parquet_files(follower.root) == files_before

    assert [merge.rows_written for merge in follower.refresh("left")] == [3]
    assert follower.preview("left", bound=2).count() == 2


def test_preview_includes_pending_deletes(follower, inbox):
    write_parquet_file(
        inbox, LEFT_FEED_SCHEMA, [change((key, 7), "delete", 2) for key in (2, 3)]
    )
    assert_rows_equal(
        follower.preview("left", 0), [(2, None, None, (2, 0, 0), "delete")]
    )
    assert_rows_equal(
        follower.preview("left", 0, keep_deleted=True), [(2, 7, 0, (2, 0, 0), "update")]
    )


def test_multi_side_refresh_rejects_single_side_options(view):
    for options in ({"keep_deleted": True}, {"starting_version": 2}):
        with pytest.raises(ConfigurationError):
            view.refresh(["left", "right"], **options)


def test_full_reload_resets_rows_change_feed_and_checkpoints(
    spark, namespace, view, loads
):
    view.source("left").upsert(create_df(spark, LEFT, [(4, 4)]))
    view.refresh("left")

    reloaded_view = bootstrap(spark, view.root, namespace, loads, "key")
    assert_rows_equal(reloaded_view.source("left").feed.read(), [])
    reloaded_view.source("left").upsert(create_df(spark, LEFT, [(1, 1)]))
    reloaded_view.refresh("left")
    assert_rows_equal(spark.table(f"{namespace}.joined"), [(1, 1, 0), (2, 0, 0)])


def test_replaced_source_requires_single_repair(spark, view):
    old_table = view.source("right").table
    Source.load(
        old_table.home,
        check_extract(create_df(spark, RIGHT, [(1, 1), (3, 3)]), "key"),
        old_table.name,
    )
    with pytest.raises(OutOfDateError):
        refresh(spark, view.root, "left")

    assert_rows_equal(view.repair(), [(1, "stale"), (2, "extra"), (3, "missing")])
    assert_rows_equal(view.read(), [(1, 0, 1), (3, 0, 3)])
    files_before = list_parquet_files(view.root)
    assert_rows_equal(view.repair(), [])
    refresh(spark, view.root, "left")
    assert list_parquet_files(view.root) == files_before


def test_catch_up_resumes_after_failure(follower, inbox):
    sizes_by_version = {2: 3, 5: 1, 6: 1, 9: 1}
    rows = [
        change((k, v), "insert", v)
        for v, size in sizes_by_version.items()
        for k in range(1, size + 1)
    ]
    write_parquet_file(inbox, LEFT_FEED_SCHEMA, rows * 2)
    with pytest.raises(SimulatedFailure):
        catch_up(follower, "left", max_changes=2, on_round=stop)
    assert_rows_equal(follower.read(), [(1, 2, 0), (2, 2, 0)])

    report_df = catch_up(JoinView.open(follower.root), "left", max_changes=2)
    assert_rows_equal(
        report_df, [(1, 2, 2, 3, 3, 2), (2, 5, 6, 2, 1, 2), (3, 9, 9, 1, 1, 2)]
    )
    assert_rows_equal(follower.read(), [(1, 9, 0), (2, 2, 0)])


def test_catch_up_processes_late_arriving_versions(follower, inbox):
    write_parquet_file(inbox, LEFT_FEED_SCHEMA, [change((1, 5), "update_postimage", 5)])
    catch_up(follower, "left", max_changes=2)
    late_changes = [change((key, 3), "update_postimage", 3) for key in (1, 2)]
    write_parquet_file(
        inbox, LEFT_FEED_SCHEMA, [*late_changes, change((4, 6), "insert", 6)]
    )
    report_df = catch_up(follower, "left", max_changes=2)
    assert_rows_equal(
        report_df, [(1, 5, 5, 1, 1, 2), (2, 3, 3, 2, 2, 2), (3, 6, 6, 1, 1, 3)]
    )
    assert_rows_equal(follower.read(), [(1, 5, 0), (2, 3, 0), (4, 6, 0)])
    assert follower.refresh("left") == []


def test_refresh_and_catch_up_skip_changes_merged_by_each_other(spark, view):
    left_source = view.source("left")
    left_source.upsert(create_df(spark, LEFT, [(1, 1)]))
    view.refresh("left")
    left_source.upsert(create_df(spark, LEFT, [(1, 2), (2, 2)]))
    assert_rows_equal(catch_up(view, "left"), [(1, 3, 3, 4, 2, 2)])
    left_source.upsert(create_df(spark, LEFT, [(2, 3)]))
    assert [merge.rows_written for merge in view.refresh("left")] == [1]
    assert_rows_equal(view.read(), [(1, 2, 0), (2, 3, 0)])


@pytest.mark.usefixtures("without_broadcasts")
def test_refreshes_for_clustered_changes_and_rebuilds_for_many_scattered_changes(
    spark, root, namespace
):
    key_space = KeySpace(size=4_000, ratio=1_000)
    loads = {f"table{side}": key_space.table(spark, side) for side in (1, 2)}
    view = JoinView.create(
        root, namespace, JoinSpec.inner(list(loads)), loads, ranges=8
    )

    view.source("table1").upsert(key_space.change_batch(spark, 1, batch=2, offset=-1))
    decision = refresh_or_rebuild(view).first()
    assert decision.strategy == "refresh"
    assert 0 < decision.bytes_rewritten < decision.view_bytes / 4
    assert estimate_costs(view).refresh == 0

    for side in (1, 2):
        view.source(f"table{side}").upsert(
            key_space.table(spark, side).filter("id % 10 = 0")
        )
    assert refresh_or_rebuild(view).first().strategy == "rebuild"
    assert view.refresh_all() == []
    assert collect_rows(view.read()) == collect_rows(view.recompute())


def test_full_table_update_triggers_rebuild_with_default_settings(
    spark, root, namespace
):
    key_space = KeySpace(size=4_000, ratio=1_000)
    view = bootstrap(
        spark, root, namespace, {f"table{n}": key_space.table(spark, n) for n in (1, 2)}
    )
    view.source("table1").upsert(key_space.table(spark, 1).filter("id % 500 = 0"))
    assert refresh_or_rebuild(view).first().strategy == "refresh"
    view.source("table1").upsert(key_space.table(spark, 1))
    assert refresh_or_rebuild(view).first().strategy == "rebuild"
    assert collect_rows(view.read()) == collect_rows(view.recompute())


def test_broadcast_keys_exclude_preimages(spark, follower):
    right_source = follower.source("right")
    right_source.upsert(create_df(spark, RIGHT, [(1, 5), (2, 5)]))
    assert right_source.feed.read().count() == 4
    assert_rows_equal(right_source.places(right_source.feed.read()), [(1,), (2,)])


def test_chain_ingests_late_file_for_completed_delivery(root, namespace, loads):
    raw_schema = f"seq int, delivery int, {LEFT}"
    raw_dir = root / "raw"
    write_parquet_file(raw_dir, raw_schema, [(1, 2, 1, 1), (5, 3, 2, 3)])
    Chain.start(root, namespace, loads, {"left": raw_dir}, "key").run()
    write_parquet_file(raw_dir, raw_schema, [(2, 2, 4, 2), (3, 2, 2, 2)])
    chain = Chain.open(root).run()
    assert_rows_equal(chain.view.read(), [(1, 1, 0), (2, 3, 0), (4, 2, 0)])
    assert chain.run().log().count() == 3


def test_multi_side_refresh_merges_each_batch_once(spark, follower, inbox):
    for key in (1, 2):
        write_parquet_file(
            inbox, LEFT_FEED_SCHEMA, [change((key, key), "update_postimage", 2)]
        )
    follower.source("right").upsert(create_df(spark, RIGHT, [(3, 3)]))
    merges = follower.refresh(["right", "left"], files_per_batch=1)
    assert [merge.rows_written for merge in merges] == [2, 1]
    assert_rows_equal(follower.read(), [(1, 1, 0), (2, 2, 0), (3, 0, 3)])


def test_downstream_view_consumes_upstream_view_change_feed(
    spark, root, namespace, follower, inbox
):
    follower.enable_capture()
    loads = {
        "pair": follower.read(),
        "more": create_df(spark, "key bigint, c int", [(1, 9), (2, 9)]),
    }
    upstreams = {"pair": follower.feed.location}
    downstream_view = bootstrap(
        spark, root / "second", f"{namespace}_2", loads, "key", upstreams
    )
    batches = [
        [change((1, 5), "update_postimage", 5)],
        [change((1, 3), "update_postimage", 3)],
    ]
    for batch in [*batches, [change((2, 0), "delete", 4)], []]:
        write_parquet_file(inbox, LEFT_FEED_SCHEMA, batch)
        follower.refresh_all()
        downstream_view.refresh_all()
    assert_rows_equal(downstream_view.read(), [(1, 5, 0, 9)])
    published_df = (
        follower.feed.read().orderBy("_commit_timestamp", "a").drop("_commit_timestamp")
    )
    assert published_df.collect() == [
        (1, 0, 0, "update_preimage", 2),
        (1, 5, 0, "update_postimage", 2),
        (2, 0, 0, "delete", 3),
    ]


def test_view_version_is_published_exactly_once_despite_failure(
    spark, view, monkeypatch
):
    view.enable_capture()
    view.source("left").upsert(create_df(spark, LEFT, [(4, 4)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(KeyedTable, "replace", stop)
        view.refresh("left")
    view.source("right").upsert(create_df(spark, RIGHT, [(3, 3)]))
    view.rebuild()
    changes_df = view.feed.read().drop("_commit_timestamp")
    assert_rows_equal(changes_df, [(4, 4, 0, "insert", 2), (3, 0, 3, "insert", 3)])
    assert collect_rows(view.read()) == collect_rows(view.recompute())


def test_add_columns_evolves_view_schema_without_rewrite(
    spark, namespace, follower, inbox
):
    files_before = list_parquet_files(follower.root)
    for _ in range(2):
        follower.add_columns("left", StructType.fromDDL("s struct<x: int, y: string>"))
    assert list_parquet_files(follower.root) == files_before
    with pytest.raises(SchemaMismatchError):
        follower.add_columns("left", StructType.fromDDL("b int"))

    evolved_schema = f"{LEFT}, s struct<y: string, x: int>, {FEED_DDL}"
    write_parquet_file(
        inbox,
        evolved_schema,
        [change((1, 1, {"y": "why", "x": 7}), "update_postimage", 2)],
    )
    view = refresh(spark, follower.root, "left")
    for df in (view.read(), view.recompute(), spark.table(f"{namespace}.joined")):
        assert_rows_equal(df, [(1, 1, 0, (7, "why")), (2, 0, 0, None)])


def test_daily_refresh_reprocesses_only_days_with_new_rows(
    spark, root, namespace, loads, inbox
):
    view = bootstrap(
        spark, root, namespace, loads, "key", {"left": inbox, "right": root / "quiet"}
    )
    next_day_version = 24 * 60
    write_parquet_file(
        inbox,
        LEFT_FEED_SCHEMA,
        [change((1, 1), "update_postimage", 2), change((2, 0), "insert", 2)],
    )
    write_parquet_file(
        inbox, LEFT_FEED_SCHEMA, [change((2, 0), "delete", next_day_version)]
    )
    first_day, second_day = refresh_by_day(view).collect()
    assert first_day[:5] == (date(2025, 3, 1), 0, 1, 0, 2)
    assert second_day[:5] == (date(2025, 3, 2), 0, 0, 1, 1)
    assert (second_day.bytes_total, second_day.rewritten_share) == (
        view.table.files.size(),
        1,
    )

    write_parquet_file(inbox, LEFT_FEED_SCHEMA, [change((4, 4), "insert", 3)])
    assert_rows_equal(refresh_by_day(view, date(2025, 3, 2)), [])
    assert [row[:5] for row in refresh_by_day(view).collect()] == [
        (date(2025, 3, 1), 1, 0, 0, 2)
    ]
    assert_rows_equal(view.read(), [(1, 1, 0), (4, 4, 0)])


@pytest.fixture
def four_days_behind(spark, root, namespace, loads, inbox):
    minutes_per_day = 24 * 60
    feed_dirs = {"left": inbox, "right": root / "right_inbox"}
    left_changes = [
        change((1, 1), "update_postimage", 2),
        change((2, 0), "delete", 2),
        change((5, 5), "insert", 2),
        change((1, 3), "update_postimage", 2 * minutes_per_day),
        change((2, 4), "insert", 3 * minutes_per_day),
    ]
    right_changes = [
        change((1, 2), "update_postimage", minutes_per_day),
        change((2, 2), "update_postimage", minutes_per_day),
        change((5, 6), "insert", 2 * minutes_per_day),
    ]
    write_parquet_file(feed_dirs["left"], LEFT_FEED_SCHEMA, left_changes)
    write_parquet_file(feed_dirs["right"], f"{RIGHT}, {FEED_DDL}", right_changes)
    return bootstrap(spark, root, namespace, loads, "key", feed_dirs)


def test_multi_day_refresh_rewrites_each_source_replica_once(
    four_days_behind, monkeypatch, any_batch_size
):
    view = four_days_behind
    rewritten_tables = []
    original_rewrite = KeyedTable.rewrite_ranges

    def record_rewrite(table, ranges, rows):
        rewritten_tables.append(table.home.name)
        original_rewrite(table, ranges, rows)

    monkeypatch.setattr(KeyedTable, "rewrite_ranges", record_rewrite)
    daily_counts = [day[1:5] for day in refresh_by_day(view).collect()]
    assert daily_counts == [(0, 1, 1, 1), (0, 1, 0, 1), (1, 1, 0, 2), (1, 0, 0, 3)]
    assert [rewritten_tables.count(name) for name in ("left", "right", "joined")] == [
        1,
        1,
        4,
    ]
    for df in (view.read(), view.recompute()):
        assert_rows_equal(df, [(1, 3, 2), (2, 4, 2), (5, 5, 6)])


def test_deferred_changes_are_applied_to_replica_after_failure(
    four_days_behind, inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Source, "recover", stop)
        refresh_by_day(four_days_behind)
    view = JoinView.open(four_days_behind.root)
    view.add_columns("left", StructType.fromDDL("c int"))
    write_parquet_file(
        inbox,
        f"{LEFT}, c int, {FEED_DDL}",
        [change((1, 7, 8), "update_postimage", 4 * 24 * 60)],
    )
    assert [day[1:5] for day in refresh_by_day(view).collect()] == [(0, 1, 0, 3)]
    for df in (view.read(), view.recompute()):
        assert_rows_equal(df, [(1, 7, 2, 8), (2, 4, 2, None), (5, 5, 6, None)])


def test_daily_report_matches_reference_sql(spark, awkward_dir):
    report_df = views.refresh_one_day(spark, awkward_dir)
    assert_matches_sql(
        report_df.select(report_df.columns[:5]),
        awkward_dir,
        views.DAILY_VIEW_CHANGES_SQL,
    )
    assert all(
        0 <= day.bytes_rewritten <= day.bytes_total for day in report_df.collect()
    )


def test_chain_resumes_from_root_and_ingests_new_deliveries(
    spark, root, namespace, loads
):
    raw_dirs = {side: root / f"raw_{side}" for side in loads}
    write_parquet_file(
        raw_dirs["left"], f"seq int, delivery int, {LEFT}", [(1, 2, 5, 1)]
    )
    write_parquet_file(
        raw_dirs["right"], f"seq int, delivery int, {RIGHT}", [(1, 2, 5, 2)]
    )
    chain = Chain.start(root, namespace, loads, raw_dirs, "key")
    chain.run(until_refresh=(2, "right"))
    assert chain.view.read().count() == 2
    files_after_upsert = list_parquet_files(root / "right")
    for name in (*loads, "joined"):
        spark.sql(f"DROP VIEW {namespace}.`{name}`")
        spark.sql(f"DROP TABLE {namespace}.{name}_by_range")

    write_parquet_file(
        raw_dirs["left"], f"seq int, delivery int, {LEFT}", [(2, 3, 5, 3)]
    )
    log_df = Chain.open(root).run().log()
    assert list_parquet_files(root / "right") == files_after_upsert
    assert_rows_equal(
        spark.sql(f"SELECT a, b FROM {namespace}.joined WHERE key = 5"), [(3, 2)]
    )
    assert_rows_equal(
        log_df,
        [(2, 1, 0, 1, 4, 0, 0, 2), (2, 2, 0, 1, 4, 0, 1, 3), (3, 1, 1, 0, 4, 1, 0, 3)],
    )
