"""Prefix sums over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freshjoin.sources.scratch import snapshot


def with_prefix_sums(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of each named expression within each group.

    A window partitioned only by group would send a large group to a single task. Instead, rows are
    range-partitioned, each partition is summed independently, and only the partition totals go
    through a per-group window. Sampling the range boundaries means the input is read twice, so
    materialize it first if it is expensive to compute.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned = snapshot(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )
    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    offset_struct = F.struct(
        *(
            _exclusive_prefix_sum(F.col(name), group_window).alias(name)
            for name in sum_exprs
        )
    )
    offsets = partition_totals.select(
        "_group", "_slice", offset_struct.alias("_carried")
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(
            {
                name: F.col("_carried")[name]
                + _exclusive_prefix_sum(sum_exprs[name], partition_window)
                for name in sum_exprs
            }
        )
        .drop("_group", "_slice", "_carried")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
