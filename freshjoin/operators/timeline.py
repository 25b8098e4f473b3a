"""Per-key window functions that handle heavy skew, such as one key with a third of the rows.

``OVER (PARTITION BY key ORDER BY time)`` sorts a key's entire history in one task. Regular keys
use that window directly, in a single shuffle. A hot key's history is split into time slices
instead. The window is evaluated within each slice, then combined with values from the other
slices using a summary with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.compare import range_partition_id
from freshjoin.functions.sql_text import quote_columns, quote, struct_of
from freshjoin.operators.skew import (
    find_slice_boundaries,
    get_boundary_keys,
    position,
    split_by_hot_keys,
)
from freshjoin.sources.scratch import checkpoint_rows

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for a window function over ``column`` that can be computed slice by slice.

    ``window`` applies both to the rows of a slice and to the slices of a key, ``summary``
    aggregates a slice to one value, and ``merge`` combines the within-slice and cross-slice results.
    """

    column: str
    window: str
    summary: str
    merge: str = "coalesce({inside}, {outside})"


def last_non_null_before(column: str) -> WindowFunction:
    """Build a window function for the last non-null value in the key's preceding events."""
    return WindowFunction(
        column,
        window=f"last({column}, true) OVER ({{rows}} {PRECEDING_ROWS_FRAME})",
        summary=f"max_by({column}, IF({column} IS NULL, NULL, {{order}}))",
    )


def next_value(column: str) -> WindowFunction:
    """Build a ``lead`` window function. If the next value is null, it may return a later one."""
    return WindowFunction(
        column, f"lead({column}) OVER ({{rows}})", f"min_by({column}, {{order}})"
    )


def sum_before(column: str) -> WindowFunction:
    """Build a window function for the sum over the key's preceding events, defaulting to 0."""
    return WindowFunction(
        column,
        window=f"zeroifnull(sum({column}) OVER ({{rows}} {PRECEDING_ROWS_FRAME}))",
        summary=f"sum({column})",
        merge="{inside} + zeroifnull({outside})",
    )


@dataclass(frozen=True)
class Timeline:
    """A window over events, partitioned by ``key`` and sorted by ``order`` ascending, nulls first."""

    key: str
    order: Sequence[str]

    def scan(self, events: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function. To chain scans, retain all columns of the result."""
        return events.selectExpr("*", *_windows(window_funcs, [self.key], self.order))


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline for events with a ``_slice`` ID column, evaluated with one task per slice."""

    slices: int

    def scan(self, events: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function, with the same results as a single window per key."""
        partition_cols = [self.key, "_slice"]
        partitioned_df = events.repartitionById(self.slices, "_slice")
        within_slice_df = partitioned_df.selectExpr(
            "*", *_windows(window_funcs, partition_cols, self.order)
        )
        # Safe to broadcast: at most two summary rows per boundary, and the boundary count is capped.
        joined_df = within_slice_df.join(
            F.broadcast(self._outside(events, window_funcs)), partition_cols
        )
        merge_exprs = (
            f"{func.merge.format(inside=name, outside=f'_outside_{name}')} AS {name}"
            for name, func in window_funcs.items()
        )
        return joined_df.selectExpr(*map(quote, events.columns), *merge_exprs)

    def _outside(
        self, events: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """For each key and slice, evaluate the window functions over the key's other slices."""
        order = struct_of(self.order)
        summary_exprs = {
            func.column: func.summary.format(order=order)
            for func in window_funcs.values()
        }
        summaries = events.groupBy(quote(self.key), "_slice").agg(
            *(
                F.expr(summary).alias(column)
                for column, summary in summary_exprs.items()
            )
        )
        cross_slice_funcs = {
            f"_outside_{name}": func for name, func in window_funcs.items()
        }
        cross_slice_exprs = _windows(cross_slice_funcs, [self.key], ["_slice"])
        return summaries.selectExpr(quote(self.key), "_slice", *cross_slice_exprs)


def apply_over_timelines(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    slice_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform(df, timeline)`` to all keys, splitting hot keys into slices.

    Slice boundaries use every ``order`` column except the last; those used must be integers, dates
    or timestamps. Duplicate rows cannot be split across slices, so hot key rows are deduplicated
    first, and ``transform`` must return the same result with or without duplicates.
    """
    boundaries = find_slice_boundaries(df, key, order[:-1], slice_rows)
    if not boundaries:
        return transform(df, Timeline(key, order))
    hot_df, regular_df = split_by_hot_keys(df, key, get_boundary_keys(boundaries))
    slice_id = range_partition_id(
        position(df, key, order[:-1]), [boundary.border for boundary in boundaries]
    )
    # Unlike distinct(), groupBy() supports map columns.
    deduplicated_df = hot_df.groupBy(*map(quote, hot_df.columns)).agg(
        F.expr(f"{slice_id} AS _slice")
    )
    hot_result = transform(
        checkpoint_rows(deduplicated_df),
        SlicedTimeline(key, order, slices=len(boundaries) + 1),
    )
    return transform(regular_df, Timeline(key, order)).union(hot_result)


def _windows(
    window_funcs: dict[str, WindowFunction],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> list[str]:
    window_spec = (
        f"PARTITION BY {quote_columns(partition_cols)} ORDER BY {quote_columns(order)}"
    )
    return [
        f"{func.window.format(rows=window_spec)} AS {name}"
        for name, func in window_funcs.items()
    ]
