"""Tests for synthetic data generation and row tagging."""

import re

import pytest

from freshjoin.plans.load_test import run_load_test
from freshjoin.plans.maintenance import get_range_health
from freshjoin.queries import generated
from freshjoin.queries.dataset import Dataset
from freshjoin.sources.synthetic import KeySpace
from tests.helpers import assert_rows_equal, collect_rows

UUID_PATTERN = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


@pytest.fixture
def size(spark, sample_dir):
    return 10 * Dataset(spark, sample_dir).read("table1_load").count()


def get_batch_ids(size, offset):
    return range((10_000 + offset) * size // 10_000, (10_002 + offset) * size // 10_000)


def assert_unique_uuids(df, *columns):
    values = [value for row in df.select(*columns).collect() for value in row]
    assert all(UUID_PATTERN.fullmatch(value) for value in values)
    assert len(set(values)) == len(values)


def test_key_arithmetic_is_exact_at_any_size():
    assert (KeySpace().tail_start, KeySpace().key_at(1)) == (9_998_000, 10_001_000)
    assert KeySpace(size=10**18 + 1).tail_start == 999_800_000_000_000_000
    assert [KeySpace(size=7, ratio=3).key_at(offset) for offset in (-1, 0, 1)] == [
        4,
        7,
        9,
    ]


def test_synthetic_table_has_sequential_keys_and_unique_uuids(spark, sample_dir, size):
    df = generated.synth_table(spark, sample_dir)
    assert_rows_equal(df.drop("random1"), [(key, 1, 1) for key in range(size)])
    assert_unique_uuids(df, "random1")


def test_synthetic_batches_have_string_labels(spark, sample_dir, size):
    batches_df = generated.synth_change_batch(spark, sample_dir)
    label_offsets = {"2": -1, "3": 0}
    expected = [
        (key, "1", label)
        for label, offset in label_offsets.items()
        for key in get_batch_ids(size, offset)
    ]
    assert_rows_equal(batches_df.drop("random1"), expected)
    assert_unique_uuids(batches_df, "random1")


def test_tagging_preserves_rows_and_adds_unique_uuids(spark, data_dir):
    orders_df, entries_df = Dataset(spark, data_dir).read_all("orders", "table4_load")
    tagged_df = generated.tag_rows(spark, data_dir)
    uuid_df = generated.uuid_column(spark, data_dir)
    expected_df = orders_df.selectExpr(
        "o_orderkey", "o_custkey", "o_orderstatus", "1", "1"
    )
    assert collect_rows(tagged_df.drop("random1")) == collect_rows(expected_df)
    assert collect_rows(uuid_df.drop("random4")) == collect_rows(entries_df)
    assert_unique_uuids(tagged_df, "random1")
    assert_unique_uuids(uuid_df, "random4")


def test_synthetic_view_contains_latest_batch_per_key(spark, sample_dir, size):
    view_df = generated.maintain_view_synthetic(spark, sample_dir)
    latest_batch = dict.fromkeys(range(size), 1)
    latest_batch |= dict.fromkeys(get_batch_ids(size, -1), 2) | dict.fromkeys(
        get_batch_ids(size, 0), 3
    )
    assert_rows_equal(
        view_df.drop("random1", "random2"),
        [(k, 1, b, 2, b) for k, b in latest_batch.items()],
    )
    assert_unique_uuids(view_df, "random1", "random2")


def test_load_test_accepts_custom_steps_and_join_key(root, namespace):
    result = run_load_test(
        root, namespace, 100, 10, [(2, 5, -1), (1, 6, 0)], join_col="order_no"
    )
    assert len(result.tasks) == 5
    assert (
        get_range_health(result.view.source("table1").table)
        .filter("overlapping_files > 0")
        .isEmpty()
    )
    assert result.view.read().selectExpr("max(order_no)").first()[0] == 109
    assert collect_rows(result.view.read()) == collect_rows(result.view.recompute())
