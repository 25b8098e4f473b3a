"""Unit tests for change feed, upsert and delivery operators on small, hand-written inputs."""

import pytest
from pyspark.sql.types import StructType

from freshjoin.errors import InvalidRowsError, SchemaMismatchError
from freshjoin.operators import changes, deliveries, upsert
from freshjoin.operators.audits import check_change_pairs
from freshjoin.operators.joins import join_changes, join_sides
from freshjoin.operators.keys import check_key
from freshjoin.operators.monitoring import get_most_changed_keys
from freshjoin.operators.ordering import with_running_total, sort_with_row_numbers
from tests.helpers import FEED_DDL, assert_rows_equal, change, create_df, collect_rows

ROW_SCHEMA = "id bigint, n int"
RAW_SCHEMA = "seq bigint, delivery int, id bigint, n string"


@pytest.fixture
def feed(spark):
    rows = [
        change((1, 10), "update_preimage", 2),
        change((1, 11), "update_postimage", 2),
        change((1, 11), "update_postimage", 2),
        change((1, 11), "update_preimage", 5),
        change((2, 21), "insert", 3),
        change((2, 20), "delete", 3),
        change((3, 30), "insert", 2),
        change((3, 30), "delete", 4),
    ]
    return create_df(spark, f"{ROW_SCHEMA}, {FEED_DDL}", rows)


def test_latest_change_ignores_preimages_and_prefers_insert_to_delete_on_tie(feed):
    latest_df = changes.get_latest_changes(feed, "id")
    assert_rows_equal(
        latest_df.select("id", "n", "_change_type"),
        [(1, 11, "update_postimage"), (2, 21, "insert"), (3, 30, "delete")],
    )
    assert collect_rows(changes.get_latest_changes(latest_df, "id")) == collect_rows(
        latest_df
    )


@pytest.mark.parametrize("version", [0, 2, 3, 9])
def test_feed_compaction_preserves_current_rows(spark, feed, version):
    initial_df = create_df(spark, ROW_SCHEMA, [(1, 10), (2, 20), (4, None)])
    compacted_df = changes.compact_feed(feed, "id", version)
    assert_rows_equal(
        changes.get_current_rows(initial_df, compacted_df, "id"),
        [(1, 11), (2, 21), (4, None)],
    )


def test_change_capture_chains_versions_and_emits_no_op_updates(spark):
    target_df = create_df(spark, ROW_SCHEMA, [(1, 10), (9, 90)])
    batch_df = create_df(
        spark,
        f"{ROW_SCHEMA}, _commit_version bigint",
        [(1, 10, 2), (2, None, 2), (2, 21, 3)],
    )
    assert_rows_equal(
        changes.capture_changes(target_df, batch_df, "id"),
        [
            (1, 10, "update_preimage", 2),
            (1, 10, "update_postimage", 2),
            (2, None, "insert", 2),
            (2, None, "update_preimage", 3),
            (2, 21, "update_postimage", 3),
        ],
    )


def test_diff_compares_maps_ignoring_entry_order(spark):
    schema = "id bigint, s struct<parts: array<map<string, int>>>"
    old = [(1, {"parts": [{"a": 1, "b": None}]}), (2, {"parts": [{"a": 1}]}), (3, None)]
    new = [
        (1, {"parts": [{"b": None, "a": 1}]}),
        (2, {"parts": [{"a": 2}]}),
        (3, {"parts": None}),
    ]
    diff_df = changes.diff_tables(
        create_df(spark, schema, old), create_df(spark, schema, new), "id"
    )
    assert_rows_equal(diff_df.select("id").distinct(), [(2,), (3,)])


def test_upsert_matches_columns_by_name_and_preserves_target_types(spark):
    target_df = create_df(spark, "n int, id bigint", [(10, 1), (20, 2)])
    batch_df = create_df(
        spark, "id int, extra string, n string", [(2, "x", None), (3, "y", " 30")]
    )
    merged_df = upsert.upsert(target_df, batch_df, "id")
    assert merged_df.dtypes == target_df.dtypes
    assert_rows_equal(merged_df, [(10, 1), (None, 2), (30, 3)])


def test_upsert_rejects_batch_with_missing_column(spark):
    with pytest.raises(SchemaMismatchError, match="'n'"):
        upsert.upsert_with_actions(
            create_df(spark, ROW_SCHEMA), create_df(spark, "id bigint"), "id"
        )


@pytest.mark.parametrize(
    "rows",
    [[(None, "1")], [("1", "1"), ("01", "2")], [("1", "x")], [("1", "3000000000")]],
    ids=["null key", "repeated after casting", "not a number", "too large"],
)
def test_check_batch_rejects_invalid_rows(spark, rows):
    with pytest.raises(InvalidRowsError):
        upsert.check_batch(
            create_df(spark, "id string, n string", rows),
            StructType.fromDDL(ROW_SCHEMA),
            "id",
        )


def test_check_key_distinguishes_adjacent_and_extreme_values(spark):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    check_key(create_df(spark, "id bigint", zip(keys)), "id")
    for duplicate_key in (-(2**63), -1, 63):
        with pytest.raises(InvalidRowsError, match="'repeats': 1"):
            check_key(create_df(spark, "id bigint", zip([*keys, duplicate_key])), "id")


def test_check_key_supports_string_and_composite_keys(spark):
    df = create_df(spark, "a int, b string", [(1, "x"), (1, "X"), (2, "x")])
    check_key(df, ["a", "b"])
    check_key(df, ["b", "a"])
    with pytest.raises(InvalidRowsError):
        check_key(df, "b")


def test_every_distinct_raw_row_is_either_applied_or_rejected(spark):
    rows = [
        (1, 2, 1, "1"),
        (2, 2, 1, " 02 "),
        (2, 2, 1, " 02 "),
        (3, 2, 1, "3\n"),
        (4, 2, None, "x"),
        (0, 3, 1, None),
    ]
    raw_df = create_df(spark, RAW_SCHEMA, rows)
    target_schema = StructType.fromDDL(ROW_SCHEMA)
    assert_rows_equal(
        deliveries.get_rejected_rows(raw_df, target_schema, "id", ["n"]).select(
            "seq", "reason"
        ),
        [(1, "superseded"), (3, "bad_n"), (4, "null_id")],
    )
    deduped_df = deliveries.deduplicate_per_delivery(
        deliveries.get_valid_rows(raw_df, target_schema, "id", ["n"]), "id"
    )
    assert_rows_equal(deduped_df, [(1, 2, 2, 2), (1, None, 3, 0)])
    assert_rows_equal(
        deliveries.get_latest_valid_rows(raw_df, target_schema, "id", ["n"]),
        [(1, None)],
    )


def test_distinct_unknown_change_types_are_not_duplicates(spark):
    rows = [change((1, 0), change_type, 2) for change_type in "xy"] + [
        change((2, 0), change_type, 2) for change_type in "xx"
    ]
    assert_rows_equal(
        check_change_pairs(create_df(spark, f"{ROW_SCHEMA}, {FEED_DDL}", rows), "id"),
        [(1, 2, "unknown_type"), (2, 2, "unknown_type"), (2, 2, "repeated")],
    )


@pytest.mark.parametrize(
    "other", ["id bigint, N string", "id string, m int", "key bigint, m int"]
)
def test_join_rejects_column_collisions_and_mismatched_join_keys(spark, other):
    with pytest.raises(SchemaMismatchError):
        join_sides([create_df(spark, ROW_SCHEMA), create_df(spark, other)], "id")


def test_join_changes_preserves_view_column_order_and_duplicates(spark, feed):
    other_df = create_df(spark, "id bigint, m string", [(1, "a"), (3, "c")])
    joined_df = join_changes(feed, other_df, "id", feed_first=False, hot=[1])
    assert_rows_equal(
        joined_df, [(1, "a", 11), (1, "a", 11), (3, "c", 30), (3, "c", 30)]
    )


def test_most_changed_keys_break_ties_by_key_and_report_share_of_total(spark, feed):
    assert_rows_equal(
        get_most_changed_keys([feed], "id", top=2), [(1, 2, 2, 0.4), (2, 3, 2, 0.4)]
    )
    assert_rows_equal(
        get_most_changed_keys(
            [create_df(spark, f"{ROW_SCHEMA}, {FEED_DDL}")], "id", top=2
        ),
        [],
    )


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(500).selectExpr("id * 7919 % 500 - 250 AS id", "2L AS weight")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_df = sort_with_row_numbers(df, "id")
        totals_df = with_running_total(df, "id", "weight", "t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted_df.rdd.getNumPartitions() > 1
    assert [(r.id, r.pos) for r in sorted_df.collect()] == [
        (n - 250, n + 1) for n in range(500)
    ]
    assert_rows_equal(totals_df, [(n - 250, 2, 2 * n + 2) for n in range(500)])
