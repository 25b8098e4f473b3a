"""Cluster rows to enable data skipping based on file statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshjoin.functions import zorder
from freshjoin.functions.compare import to_ordinal
from freshjoin.functions.sql_text import quote


def cluster_rows(
    df: DataFrame, by: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition on ``by`` into sorted, non-overlapping partitions of roughly equal size.

    If values repeat, end ``by`` with a unique column so that a skewed value can span files.
    """
    columns = [quote(name) for name in by]
    partitioned = (
        df.repartitionByRange(num_files, *columns)
        if num_files
        else df.repartitionByRange(*columns)
    )
    return partitioned.sortWithinPartitions(*columns)


def with_z_value(
    df: DataFrame, by: Sequence[str], output_col: str = "z_value"
) -> DataFrame:
    """Add a Z-order value computed from the min-max scaled ``by`` columns."""
    ordinals = [to_ordinal(df.schema[column]) for column in by]
    bounds = df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in ordinals)
    ).first()
    bits = zorder.bits_per_column(len(by))
    scaled = {
        f"_scaled{index}": zorder.scale(ordinal, low, high, bits)
        for index, (ordinal, (low, high)) in enumerate(zip(ordinals, bounds))
    }
    return df.selectExpr(
        "*", *(f"{sql} AS {alias}" for alias, sql in scaled.items())
    ).selectExpr(
        *map(quote, df.columns),
        f"{zorder.interleave_bits(list(scaled), bits)} AS {quote(output_col)}",
    )
