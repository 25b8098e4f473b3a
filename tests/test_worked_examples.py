"""Test history, audit and monitoring operators against hand-computed results.

Both sides start with keys 1 to 3. Version ``v`` is committed ``v`` minutes after ``START_TIME``.

* Left: key 1 is updated in versions 2 and 6, key 2 is deleted in 4, and key 5 is inserted in 6.
* Right: key 1 is updated in version 4, and key 3 is deleted in 8.
"""

from datetime import timedelta

import pytest

from freshjoin.operators import audits, history, monitoring
from freshjoin.operators.history import TrackedTable
from freshjoin.operators.upsert import upsert_if_newer
from tests.helpers import FEED_DDL, START_TIME, assert_rows_equal, change, create_df

LEFT = "id bigint, a int"
RIGHT = "id bigint, b int"


def update(key, old_value, new_value, version):
    images = {"update_preimage": old_value, "update_postimage": new_value}
    return [
        change((key, value), change_type, version)
        for change_type, value in images.items()
    ]


def build_minute_offset_expr(column):
    return f"(unix_seconds({column}) - {int(START_TIME.timestamp())}) DIV 60"


@pytest.fixture
def left(spark):
    changes = [*update(1, 10, 11, 2), *update(1, 11, 12, 6), *update(1, 11, 12, 6)]
    changes += [change((2, 20), "delete", 4), change((5, 50), "insert", 6)]
    initial_df = create_df(spark, LEFT, [(1, 10), (2, 20), (3, 30)])
    return TrackedTable(initial_df, create_df(spark, f"{LEFT}, {FEED_DDL}", changes))


@pytest.fixture
def right(spark):
    changes = [*update(1, 100, 101, 4), change((3, 300), "delete", 8)]
    initial_df = create_df(spark, RIGHT, [(1, 100), (2, 200), (3, 300)])
    return TrackedTable(initial_df, create_df(spark, f"{RIGHT}, {FEED_DDL}", changes))


def test_table_as_of_version(left, any_batch_size):
    assert_rows_equal(history.table_as_of(left, "id", 5), [(1, 11), (3, 30)])


def test_join_as_of_includes_commits_at_exact_timestamp(left, right):
    joined_df = history.join_as_of(
        [left, right], "id", START_TIME + timedelta(minutes=4)
    )
    assert_rows_equal(joined_df, [(1, 11, 101), (3, 30, 300)])


def test_net_changes(left, any_batch_size):
    net_changes_df = history.get_net_changes(left, "id", 2).select(
        "id", "change", "before.a", "after.a"
    )
    assert_rows_equal(
        net_changes_df,
        [(1, "update", 11, 12), (2, "delete", 20, None), (5, "insert", None, 50)],
    )


def test_row_history(left, any_batch_size):
    first_key_history = [(1, 10, 0, 2), (1, 11, 2, 6), (1, 12, 6, None)]
    other_keys_history = [(2, 20, 0, 4), (3, 30, 0, None), (5, 50, 6, None)]
    assert_rows_equal(
        history.build_row_history(left, "id"), first_key_history + other_keys_history
    )


def test_join_history(left, right):
    periods_df = history.build_join_history([left, right], "id").selectExpr(
        "id",
        "period_no",
        build_minute_offset_expr("valid_from"),
        build_minute_offset_expr("valid_to"),
        "a",
        "b",
    )
    assert_rows_equal(
        periods_df,
        [
            (1, 1, None, 2, 10, 100),
            (1, 2, 2, 4, 11, 100),
            (1, 3, 4, 6, 11, 101),
            (1, 4, 6, None, 12, 101),
            (2, 1, None, 4, 20, 200),
            (3, 1, None, 8, 30, 300),
        ],
    )


def test_changes_join_other_side_as_of_commit_time(left, right, any_batch_size):
    joined_df = history.join_changes_as_of(left.feed, right, "id")
    assert_rows_equal(
        joined_df.select("id", "a", "b"), [(1, 11, 100), (1, 12, 101), (2, 20, 200)]
    )


def test_daily_join_changes(left, right, any_batch_size):
    changes_df = history.get_daily_join_changes([left, right], "id").drop("change_day")
    expected_updates = [
        (1, 10, 100, "update_preimage"),
        (1, 12, 101, "update_postimage"),
    ]
    assert_rows_equal(
        changes_df, [*expected_updates, (2, 20, 200, "delete"), (3, 30, 300, "delete")]
    )


def test_feed_continuity_check_detects_each_missing_change_type(
    spark, left, any_batch_size
):
    assert_rows_equal(audits.check_feed_continuity(left, "id"), [])
    invalid_changes = [change((3, 31), "insert", 9), change((2, 20), "delete", 9)]
    feed_df = left.feed.filter("_commit_version > 2").union(
        create_df(spark, f"{LEFT}, {FEED_DDL}", invalid_changes)
    )
    violations_df = audits.check_feed_continuity(
        TrackedTable(left.load, feed_df), "id"
    ).drop("_change_type")
    assert_rows_equal(
        violations_df, [(1, 6, "other_values"), (2, 9, "no_row"), (3, 9, "row_exists")]
    )


def test_version_summary_excludes_duplicates(spark, left):
    feed_df = left.feed.union(
        create_df(spark, f"{LEFT}, {FEED_DDL}", update(3, 30, 30, 6))
    )
    summary_df = audits.summarize_versions(feed_df, "id").drop("committed_at")
    assert_rows_equal(summary_df, [(2, 0, 1, 0, 0), (4, 0, 0, 1, 0), (6, 1, 2, 0, 1)])


def test_unmatched_keys(left, right):
    unmatched_df = audits.find_unmatched_keys(left, right, "id")
    assert_rows_equal(
        unmatched_df.selectExpr(
            "id", "side", "reason", build_minute_offset_expr("deleted_at")
        ),
        [(2, 2, "deleted", 4), (3, 1, "deleted", 8), (5, 1, "not_arrived", None)],
    )


def test_upsert_overwrites_only_with_equal_or_newer_batch(spark):
    schema = "id bigint, batch int, v string"
    target_df = create_df(spark, schema, [(key, 5, "stored") for key in (1, 2, 3)])
    rows = [(1, 4, "older"), (2, 5, "equal"), (3, 6, "newer"), (4, 1, "new")]
    batch_df = create_df(spark, schema, rows)
    merged_df = upsert_if_newer(target_df, batch_df, "id", ["batch"]).drop("batch")
    assert_rows_equal(
        merged_df, [(1, "stored"), (2, "equal"), (3, "newer"), (4, "new")]
    )


def test_join_key_check_reports_null_and_duplicate_keys(spark, left):
    dirty_df = create_df(spark, "id bigint", zip([1, 1, 1, 9, None]))
    report_df = audits.check_join_keys(
        {"left": left.load, "dirty": dirty_df}, "id", anchor="left"
    )
    assert_rows_equal(
        report_df,
        [("left", 3, 0, 3, 0, 3, 1, True), ("dirty", 5, 1, 2, 1, 1, 3, False)],
    )


def test_backlog_excludes_duplicates_and_preimages(left):
    pending_df = left.feed.filter("_commit_version > 2")
    offset_exprs = [
        build_minute_offset_expr("oldest_commit"),
        build_minute_offset_expr("newest_commit"),
    ]
    backlog_df = monitoring.measure_backlog(pending_df, "id")
    assert_rows_equal(
        backlog_df.selectExpr(*backlog_df.columns[:4], *offset_exprs),
        [(3, 2, 3, 4, 4, 6)],
    )
    assert_rows_equal(
        monitoring.measure_backlog(pending_df.limit(0), "id"),
        [(0, 0, 0, None, None, None)],
    )


def test_changed_key_ranges(left):
    changed_ranges_df = monitoring.summarize_changed_ranges(left, "id", width=4)
    assert_rows_equal(
        changed_ranges_df, [(START_TIME.date(), 0, 2, 3), (START_TIME.date(), 4, 1, 0)]
    )
