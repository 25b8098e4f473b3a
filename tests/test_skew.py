"""Tests that splitting hot keys redistributes work without changing the results."""

import pytest

from freshjoin.operators import history
from freshjoin.operators.audits import check_feed_continuity
from freshjoin.operators.history import TrackedTable
from freshjoin.operators.skew import (
    find_slice_boundaries,
    find_hot_keys,
    join_many_to_one,
)
from freshjoin.queries import audits, time_travel
from freshjoin.queries.dataset import Dataset
from tests.helpers import assert_matches_sql, create_df, collect_rows


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Dataset(spark, awkward_dir).tracked("table1", "table2")


@pytest.fixture(params=[1, 12], ids=["every key sliced", "hot key sliced"])
def slice_rows(request):
    return request.param


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id AS version"
    )
    splits = find_slice_boundaries(df, "key", ["version"])
    assert {split.key for split in splits} == {-1}
    bounds = [0, *sorted(split.border[-1] for split in splits), 600_000]
    assert max(high - low for low, high in zip(bounds, bounds[1:])) / 3 < 600_000 / 8


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(100_000), "id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    rows = [("hot", 1), ("hot", 1), ("lone", 2), ("a", 3), (None, 4)]
    fact_df = create_df(spark, "k string, n int", rows)
    lookup_df = create_df(spark, "k string, m int", [("hot", 5), ("a", 6), ("b", 7)])
    result_df = join_many_to_one(fact_df, lookup_df, "k", ["hot", "lone"], how)
    assert collect_rows(result_df) == collect_rows(fact_df.join(lookup_df, "k", how))


def test_sliced_row_history_matches_sql(tables, awkward_dir, slice_rows):
    table = TrackedTable(tables[0].load, tables[0].feed.filter("_commit_version >= 2"))
    result_df = history.build_row_history(table, "id", slice_rows)
    assert_matches_sql(result_df, awkward_dir, time_travel.ROW_HISTORY_SQL)


def test_sliced_join_history_matches_sql(tables, awkward_dir, slice_rows):
    result_df = history.build_join_history(tables, "id", slice_rows).drop(
        "table1", "table2"
    )
    assert_matches_sql(result_df, awkward_dir, time_travel.VIEW_HISTORY_SQL)


def test_sliced_as_of_join_matches_sql(tables, awkward_dir, slice_rows):
    result_df = history.join_changes_as_of(tables[0].feed, tables[1], "id", slice_rows)
    expected_sql = time_travel.JOIN_CHANGES_AS_OF_SQL
    assert_matches_sql(result_df.drop("table1", "table2"), awkward_dir, expected_sql)


def test_sliced_feed_continuity_check_matches_sql(tables, awkward_dir, slice_rows):
    result_df = check_feed_continuity(tables[0], "id", slice_rows)
    assert_matches_sql(result_df, awkward_dir, audits.FEED_CHAIN_CHECK_SQL)
