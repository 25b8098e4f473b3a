"""Tests that clustering preserves rows and orders files by the clustering key."""

from collections import Counter
from datetime import date
from itertools import pairwise

from freshjoin import Source
from freshjoin.operators.clustering import with_z_value
from freshjoin.plans.maintenance import get_range_health, recluster_source
from freshjoin.queries import tables
from freshjoin.queries.dataset import Dataset
from freshjoin.sources.layout import check_extract
from tests.helpers import assert_rows_equal, list_parquet_files, create_df, collect_rows


def assert_files_clustered_by(clustered_df, column):
    rows = clustered_df.selectExpr(column, "file_no", "input_file_name()").collect()
    assert all(a.file_no <= b.file_no for a, b in pairwise(sorted(rows)))
    row_counts = Counter((file_no, path) for _, file_no, path in rows)
    assert sorted(file_no for file_no, _ in row_counts) == list(range(len(row_counts)))
    assert len({path for _, path in row_counts}) == len(row_counts) >= 4
    assert max(row_counts.values()) <= 2 * len(rows) / len(row_counts)


def min_max_scale(values):
    non_null = [value for value in values if value is not None]
    low, high = min(non_null), max(non_null)
    return [0 if v is None else (v - low) * 65535 // (high - low) for v in values]


def test_clustering_by_key(spark, data_dir):
    clustered_df = tables.cluster_by_key(spark, data_dir)
    source_df = Dataset(spark, data_dir).read("table2_load")
    assert collect_rows(clustered_df.drop("file_no")) == collect_rows(source_df)
    assert_files_clustered_by(clustered_df, "id")


def test_clustering_in_z_order(spark, data_dir):
    clustered_df = tables.cluster_zorder(spark, data_dir)
    source_rows = Dataset(spark, data_dir).read("table4_load").collect()
    ids = min_max_scale([row.id for row in source_rows])
    days = min_max_scale(
        [row.day4 and (row.day4 - date(1970, 1, 1)).days for row in source_rows]
    )
    bits = (
        "".join(a + b for a, b in zip(f"{i:016b}", f"{d:016b}"))
        for i, d in zip(ids, days)
    )
    assert_rows_equal(
        clustered_df.drop("file_no"),
        [(*row, int(z, 2)) for row, z in zip(source_rows, bits)],
    )
    assert_files_clustered_by(clustered_df, "z_value")


def test_z_value_handles_extreme_constant_and_null_columns(spark):
    df = create_df(
        spark, "a bigint, b int, c int", [(-(2**63), 5, None), (2**63 - 1, 5, None)]
    )
    z_values_df = with_z_value(df, ["a", "b", "c"]).select("z_value")
    assert_rows_equal(z_values_df, [(0,), (int("100" * 16, 2),)])


def test_reclustering_rewrites_only_fragmented_ranges_and_emits_no_changes(spark, root):
    initial_df = spark.range(400).selectExpr("id", "0 AS n")
    source = Source.load(root, check_extract(initial_df, "id", ranges=4))
    source.enable_capture()
    for start in (340, 341):
        source.upsert(spark.range(start, 360, 2).selectExpr("id", "1 AS n"))
    rows_before = collect_rows(source.table.read())
    files_before = list_parquet_files(root)

    (report,) = recluster_source(source).collect()
    assert (
        len(files_before - list_parquet_files(root)),
        len(list_parquet_files(root) - files_before),
    ) == (3, 1)
    assert (report.files_before, report.overlapping_files, report.files_after) == (
        3,
        2,
        1,
    )
    assert collect_rows(source.table.read()) == rows_before
    assert get_range_health(source.table).filter("decayed").isEmpty()
    assert recluster_source(source).isEmpty()


def test_reclustering_after_deliveries_reduces_file_count(spark, sample_dir):
    report = tables.recluster_changed_ranges(spark, sample_dir).collect()
    assert report
    assert all(row.files_after < row.files_before for row in report)
