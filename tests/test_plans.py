"""Tests for physical plan properties that query results alone cannot verify."""

import pytest

from freshjoin.operators import history
from freshjoin.operators.audits import check_feed_continuity
from freshjoin.operators.joins import join_change_batch
from freshjoin.plans.spec import JoinSpec
from freshjoin.plans.view import ALL_JOIN_KEYS_SETTING
from freshjoin.queries import audits, feeds, monitoring, tables, time_travel
from freshjoin.session import session_setting
from tests.helpers import (
    FEED_DDL,
    assert_matches_sql,
    change,
    create_df,
    get_executed_plan,
    count_shuffled_rows,
)

UNSCALABLE_OPERATORS = ("Python", "Cartesian", "NestedLoop", "SinglePartition")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (feeds.drop_preimages, 0),
        (feeds.latest_change_per_key, 1),
        (time_travel.net_changes, 1),
        (time_travel.row_history, 1),
        (time_travel.view_history, 1),
        (time_travel.join_changes_as_of, 1),
        (audits.feed_chain_check, 1),
        (audits.unmatched_keys, 2),
        (tables.join_full, 2),
        (monitoring.approx_changed_keys, 2),
    ],
)
def test_jobs_have_expected_shuffle_count(
    spark, sample_dir, without_broadcasts, job, shuffles
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("Exchange ") == shuffles
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)


@pytest.mark.parametrize(
    "job",
    [
        lambda table: history.get_net_changes(table, "id", 0),
        lambda table: history.table_as_of(table, "id", 9),
        lambda table: history.build_row_history(table, "id"),
        lambda table: history.get_daily_join_changes([table], "id"),
        lambda table: history.join_changes_as_of(table.feed.drop("n"), table, "id"),
        lambda table: check_feed_continuity(table, "id"),
    ],
    ids=[
        "net changes",
        "as of",
        "row history",
        "daily changes",
        "changes as of",
        "chain check",
    ],
)
def test_shuffle_size_scales_with_feed_not_initial_load(spark, job):
    initial_df = spark.range(10_000).selectExpr("id", "0 AS n")
    changes = [change((key, 1), "insert", 2) for key in range(5)]
    feed_df = create_df(spark, f"id bigint, n int, {FEED_DDL}", changes)
    assert 0 < count_shuffled_rows(job(history.TrackedTable(initial_df, feed_df))) < 50


def test_change_batch_join_shuffles_only_matching_rows(spark):
    other_df = spark.range(10_000).selectExpr("id", "0 AS m")
    changes = [change((key, 1), "insert", 2) for key in range(5)]
    batch_df = create_df(spark, f"id bigint, n int, {FEED_DDL}", changes)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            0
            < count_shuffled_rows(
                join_change_batch(batch_df, other_df, "id", feed_first=False)
            )
            < 50
        )


def test_join_by_range_shuffles_each_side_once(spark, without_broadcasts):
    sides = {name: spark.range(100).selectExpr("id", f"id AS {name}") for name in "ab"}
    with session_setting(spark, ALL_JOIN_KEYS_SETTING, "false"):
        plan = get_executed_plan(
            JoinSpec.inner("ab").build_by_range(sides, "id DIV 10")
        )
    assert plan.count("Exchange ") == plan.count("hashpartitioning(_range") == 2


def test_key_filter_is_pushed_down_to_every_scan(spark, sample_dir, capsys):
    tables.filter_key_tail(spark, sample_dir).explain("formatted")
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert len(filters) == 4
    assert all("GreaterThanOrEqual(id," in line for line in filters)


@pytest.mark.parametrize(
    "job",
    [
        audits.unmatched_keys,
        audits.join_key_check,
        monitoring.hot_keys,
        monitoring.refresh_backlog,
    ],
)
def test_key_only_jobs_prune_payload_columns(spark, sample_dir, job):
    assert "random" not in get_executed_plan(job(spark, sample_dir))


def test_sorted_results_are_in_key_order(spark, awkward_dir):
    for job in (tables.sort_by_key, tables.sql_query):
        ids = [row.id for row in job(spark, awkward_dir).collect()]
        assert ids == sorted(ids) != []


def test_key_range_reads_have_bounded_read_amplification(spark, data_dir):
    reads_df = tables.read_key_ranges(spark, data_dir)
    totals_df = reads_df.drop("files_read", "files_total")
    assert_matches_sql(totals_df, data_dir, tables.KEY_RANGE_TOTALS_SQL)
    files_read, files_total = reads_df.selectExpr(
        "sum(files_read)", "max(files_total)"
    ).first()
    assert files_total <= files_read <= 2 * (files_total + 10)
