"""Tests that approximate counts stay within 5% error and quantiles within 1% rank error."""

from bisect import bisect_left, bisect_right

import pytest

from freshjoin.operators import estimates
from freshjoin.queries import monitoring
from freshjoin.queries.plain_sql import NOT_PREIMAGE, UTC_DAY
from tests.helpers import FEED_DDL, assert_rows_equal, create_df, run_duckdb_sql


def column(data_dir, query):
    return run_duckdb_sql(data_dir, query).column(0).to_pylist()


def assert_balanced_boundaries(boundaries_df, ids):
    ids = sorted(ids)
    boundaries = dict(boundaries_df.collect())
    assert list(boundaries) == list(range(1, 16))
    assert list(boundaries.values()) == sorted(boundaries.values())
    assert set(boundaries.values()) <= set(ids)
    for k, boundary in boundaries.items():
        assert bisect_left(ids, boundary) <= (k / 16 + 0.01) * len(ids) + 1
        assert bisect_right(ids, boundary) >= (k / 16 - 0.01) * len(ids) - 1


@pytest.fixture
def large_feed(spark):
    """Return 300,000 changes to 200,001 ids over three days, a third of them on one hot key."""
    return spark.range(300_000).selectExpr(
        "timestamp_seconds(id DIV 100000 * 86400) AS _commit_timestamp",
        "id AS _commit_version",
        "IF(id % 3 = 0, 0, id) AS id",
        "'insert' AS _change_type",
    )


def test_changed_keys_per_day(spark, data_dir):
    changes = run_duckdb_sql(
        data_dir,
        f"SELECT side, {UTC_DAY} AS day, id FROM {monitoring.BOTH_FEEDS_SQL} WHERE {NOT_PREIMAGE}",
    ).to_pylist()
    actual = monitoring.approx_changed_keys(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        {(c["side"], c["day"]) for c in changes}
    )
    for side, day, day_ids, total_ids in actual:
        cumulative_changes = [
            c for c in changes if c["side"] == side and c["day"] <= day
        ]
        daily_changes = [c for c in cumulative_changes if c["day"] == day]
        assert day_ids == pytest.approx(
            len({c["id"] for c in daily_changes}), rel=0.05, abs=2
        )
        assert total_ids == pytest.approx(
            len({c["id"] for c in cumulative_changes}), rel=0.05, abs=2
        )


def test_key_boundaries(spark, data_dir):
    ids = column(data_dir, "SELECT id FROM table1_feed")
    assert_balanced_boundaries(monitoring.approx_key_boundaries(spark, data_dir), ids)


def test_refresh_size(spark, data_dir):
    actual = monitoring.approx_refresh_size(spark, data_dir).collect()
    assert [row.side for row in actual] == [1, 2]
    for side, changed_ids, joined_ids in actual:
        changed = set(
            column(data_dir, f"SELECT id FROM table{side}_feed WHERE {NOT_PREIMAGE}")
        )
        joined = changed.intersection(
            column(data_dir, f"SELECT id FROM table{3 - side}_load")
        )
        tolerance = max(3, 0.05 * len(changed))
        assert (changed_ids, joined_ids) == pytest.approx(
            (len(changed), len(joined)), abs=tolerance
        )


def test_estimates_stay_accurate_with_saturated_sketches(spark, large_feed):
    daily_counts = (
        estimates.estimate_changed_keys_per_day([large_feed], "id")
        .orderBy("change_day")
        .collect()
    )
    assert [row.total_ids for row in daily_counts] == pytest.approx(
        [66_667, 133_334, 200_001], rel=0.05
    )

    size = estimates.refresh_size(
        large_feed, spark.range(240_000, 5_000_000), "id"
    ).first()
    assert tuple(size) == pytest.approx((200_001, 40_000), abs=10_000)

    ids = [n if n % 3 else 0 for n in range(300_000)]
    assert_balanced_boundaries(
        estimates.estimate_key_boundaries(large_feed, "id", 16), ids
    )


def test_estimates_handle_empty_feed(spark):
    feed_df = create_df(spark, f"id bigint, {FEED_DDL}")
    assert_rows_equal(estimates.estimate_changed_keys_per_day([feed_df], "id"), [])
    assert_rows_equal(estimates.estimate_key_boundaries(feed_df, "id", 16), [])
    assert_rows_equal(estimates.refresh_size(feed_df, spark.range(5), "id"), [(0, 0)])
