"""Incrementally maintained aggregates over a stored table, avoiding full table scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.sql_text import quote
from freshjoin.sources.folder import Folder
from freshjoin.sources.ranges import RANGE_COLUMN, RangeFolder
from freshjoin.sources.table import KeyedTable


@dataclass(frozen=True)
class Summary:
    """A grouped aggregation. ``sums`` maps names to additive SQL aggregates, like count and sum."""

    group_by: Sequence[str]
    sums: Mapping[str, str]


class Subtotals:
    """A table summary, stored as one partial aggregate per group and key range.

    After a merge, subtotals for the rewritten ranges are recomputed rather than adjusted by
    deltas, so replayed changes are never double-counted and no before-images are needed.
    """

    def __init__(self, table: KeyedTable, summary: Summary):
        self.table = table
        self.summary = summary

    def update(self, ranges: Sequence[int] = ()) -> None:
        """Recompute subtotals for ``ranges``, or for all ranges if the table's folder changed."""
        data_folder_name = self.table.files.folder.name
        if self.table.properties.get("subtotals_of") != data_folder_name:
            self._files().write(self._count(None))
            self.table.set_properties(subtotals_of=data_folder_name)
        elif ranges:
            self._files().write(self._count(ranges), ranges)

    def read(self) -> DataFrame:
        """Return the totals, with one row per group."""
        self.update()
        total_exprs = (
            F.expr(f"sum({quote(name)}) AS {quote(name)}") for name in self.summary.sums
        )
        return (
            self._files()
            .read()
            .groupBy(*map(quote, self.summary.group_by))
            .agg(*total_exprs)
        )

    def _count(self, ranges: Sequence[int] | None) -> DataFrame:
        agg_exprs = (
            F.expr(f"{sql} AS {quote(name)}") for name, sql in self.summary.sums.items()
        )
        grouped = self.table.files.read(ranges).groupBy(
            RANGE_COLUMN, *map(quote, self.summary.group_by)
        )
        return grouped.agg(*agg_exprs).hint("rebalance", RANGE_COLUMN)

    def _files(self) -> RangeFolder:
        folder = Folder(self.table.spark, f"{self.table.files.folder}_subtotals")
        return RangeFolder(folder, self._count([]).drop(RANGE_COLUMN).schema)
