"""File compaction and clustering for faster reads. No rows are modified and no changes are published."""

import math
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.sql_text import quote, struct_of
from freshjoin.operators.clustering import cluster_rows, with_z_value
from freshjoin.plans.source import Source
from freshjoin.sources import catalog
from freshjoin.sources.folder import Folder
from freshjoin.sources.ranges import RANGE_COLUMN
from freshjoin.sources.scratch import snapshot
from freshjoin.sources.table import KeyedTable

TARGET_FILE_BYTES = 128 << 20
MIN_FILES = 8
ONE_FILE_PER_TASK = {"maxRecordsPerFile": 0}


def cluster_table(
    table_name: str, cluster_cols: Sequence[str], root: Folder
) -> DataFrame:
    """Rewrite a plain catalog table under ``root`` as sorted, non-overlapping files."""
    df = catalog.read_table(root.spark, table_name)
    folder = catalog.get_table_location(root.spark, table_name)
    clustered_df = cluster_rows(df, cluster_cols, _target_file_count(folder))
    return catalog.replace_table(clustered_df, table_name, root, **ONE_FILE_PER_TASK)


def write_z_ordered(
    table_folder: Folder, z_cols: Sequence[str], row_key: str, output_folder: Folder
) -> DataFrame:
    """Copy a table to a new folder in Z-order to enable data skipping on any of ``z_cols``."""
    df = with_z_value(table_folder.read(), z_cols)
    clustered_df = cluster_rows(
        df, ["z_value", row_key], _target_file_count(table_folder)
    )
    return catalog.write_to_new_folder(clustered_df, output_folder, **ONE_FILE_PER_TASK)


def with_file_numbers(clustered_df: DataFrame) -> DataFrame:
    """Add ``file_no`` to a newly clustered table, whose part file numbers follow the sort order."""
    file_no_expr = "CAST(split_part(_metadata.file_name, '-', 2) AS INT) AS file_no"
    return clustered_df.selectExpr("*", file_no_expr)


def get_range_health(
    table: KeyedTable, ranges: Sequence[int] | None = None
) -> DataFrame:
    """Return row, byte, file and overlapping file counts for each key range, with a ``decayed`` flag.

    A file counts as overlapping if it overlaps an earlier one. A range is ``decayed`` if it has
    overlapping files or more than twice the file count its size requires. Only key columns are read.
    """
    sort_key = struct_of(table.place_columns)
    file_stats_df = (
        table.files.read(ranges, with_file=True)
        .groupBy(RANGE_COLUMN, "_file")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n_rows",
                    f"min({sort_key}) AS low",
                    f"max({sort_key}) AS high",
                ],
            )
        )
    )
    preceding_window = f"PARTITION BY {RANGE_COLUMN} ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    target_files_expr = f"ceil(bytes / {TARGET_FILE_BYTES})"
    return (
        file_stats_df.selectExpr(
            "*", f"low <= max(high) OVER ({preceding_window}) AS overlaps"
        )
        .groupBy(F.expr(f"{RANGE_COLUMN} AS range_no"))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(_file.size) AS bytes"),
            F.expr("count(*) AS files"),
            F.expr("count_if(overlaps) AS overlapping_files"),
        )
        .selectExpr(
            "*", f"overlapping_files > 0 OR files > 2 * {target_files_expr} AS decayed"
        )
    )


def recluster_ranges(
    table: KeyedTable, ranges: Sequence[int] | None = None
) -> DataFrame:
    """Rewrite any of the given ranges flagged ``decayed`` and return before and after file statistics."""
    fragmented_df = snapshot(get_range_health(table, ranges).filter("decayed"))
    range_sizes = dict(fragmented_df.select("range_no", "bytes").collect())
    range_ids = sorted(range_sizes)
    sort_cols = [RANGE_COLUMN, *table.place_columns]
    df = table.files.read(range_ids)
    if any(size > TARGET_FILE_BYTES for size in range_sizes.values()):
        num_files = math.ceil(sum(range_sizes.values()) / TARGET_FILE_BYTES)
        table.rewrite_ranges(range_ids, cluster_rows(df, sort_cols, num_files))
    elif range_ids:
        compacted_df = df.repartition(RANGE_COLUMN).sortWithinPartitions(
            *map(quote, sort_cols)
        )
        table.rewrite_ranges(range_ids, compacted_df)
    after_df = get_range_health(table, range_ids).selectExpr(
        "range_no", "files AS files_after", "bytes AS bytes_after"
    )
    before_df = fragmented_df.selectExpr(
        "range_no",
        "n_rows",
        "files AS files_before",
        "overlapping_files",
        "bytes AS bytes_before",
    )
    return before_df.join(after_df, "range_no")


def recluster_source(source: Source) -> DataFrame:
    """Recluster a source, checking only the ranges modified since it was last clustered."""
    source.recover()
    recent_entries = takewhile(
        lambda entry: entry["operation"] not in ("cluster", "recluster"),
        source.history.newest_first(),
    )
    modified_ranges = sorted(
        {range_id for entry in recent_entries for range_id in entry.get("ranges", ())}
    )
    report_df = recluster_ranges(
        source.table, None if source.is_copy else modified_ranges
    )
    source.history.record("recluster")
    return report_df


def _target_file_count(table_folder: Folder) -> int:
    return max(MIN_FILES, math.ceil(table_folder.size() / TARGET_FILE_BYTES))
