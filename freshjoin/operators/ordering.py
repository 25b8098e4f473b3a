"""Key filtering, plus global row numbers and running totals without a single-partition window."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.sql_text import quote
from freshjoin.sources.scratch import checkpoint_rows

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def filter_by_min_key(df: DataFrame, key: str, min_key: object) -> DataFrame:
    """Filter a table or stream to rows whose key is at least ``min_key``."""
    return df.filter(F.col(quote(key)) >= min_key)


def sort_with_row_numbers(
    df: DataFrame, key: str, output_col: str = "pos"
) -> DataFrame:
    """Sort by ascending key and add consecutive row numbers starting at 1, in one shuffle."""
    sorted_df = _sort_and_checkpoint(df, key)
    row_number_expr = (
        f"{_partition_offset_sql(sorted_df, '1')} + _index + 1 AS {quote(output_col)}"
    )
    return sorted_df.selectExpr(*map(quote, df.columns), row_number_expr)


def with_running_total(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col``, up to and including each row's key."""
    sorted_df = _sort_and_checkpoint(df, key)
    local_sum_expr = (
        f"sum({quote(value_col)}) OVER (PARTITION BY _part ORDER BY {quote(key)})"
    )
    total_expr = f"{_partition_offset_sql(sorted_df, quote(value_col))} + {local_sum_expr} AS {quote(output_col)}"
    return sorted_df.selectExpr(*map(quote, df.columns), total_expr)


def _sort_and_checkpoint(df: DataFrame, key: str) -> DataFrame:
    """Sort, add partition IDs and row indexes, and checkpoint to keep partition boundaries stable."""
    return checkpoint_rows(
        df.orderBy(quote(key)).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() & {ROW_INDEX_MASK} AS _index",
        )
    )


def _partition_offset_sql(sorted_df: DataFrame, value_expr: str) -> str:
    """Build SQL for the sum over all preceding partitions, collecting one total per partition."""
    totals = dict(
        sorted_df.groupBy("_part").agg(F.expr(f"sum({value_expr})")).collect()
    )
    offsets = accumulate(
        (totals.get(partition, 0) for partition in range(max(totals, default=0))),
        initial=0,
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
