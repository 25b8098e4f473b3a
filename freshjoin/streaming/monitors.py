"""Persistent, restartable metrics over change streams.

Changes can arrive days late, so a watermark could not evict streaming state without dropping rows.
These jobs keep their state in tables instead, and each run reads only the partitions affected by
its new rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.periods import MICROS_PER_HOUR, utc_hour, whole_seconds_between
from freshjoin.functions.sql_text import quote
from freshjoin.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    SIDE,
    TIMESTAMP,
    VERSION,
    union_feeds,
)
from freshjoin.sources.folder import Folder
from freshjoin.sources.journal import Journal
from freshjoin.sources.layout import Layout, fit_extract
from freshjoin.sources.subtotals import Subtotals, Summary
from freshjoin.sources.table import KeyedTable
from freshjoin.streaming.drain import drain, drain_to_files
from freshjoin.streaming.upserts import accumulate

HOURLY_COUNTS = Summary(
    group_by=(SIDE, "hour_start"),
    sums={
        "inserted": f"count_if({CHANGE_TYPE} = '{INSERT}')",
        "updated": f"count_if({CHANGE_TYPE} = '{POSTIMAGE}')",
        "deleted": f"count_if({CHANGE_TYPE} = '{DELETE}')",
    },
)


def log_arrivals(stream_df: DataFrame, folder: Folder) -> DataFrame:
    """Append new rows to a log, tagged with the current ``run`` number, and return the full log."""
    run_journal = Journal(folder / "runs")
    log_df = drain_to_files(
        stream_df.selectExpr(f"{run_journal.count() + 1} AS run", "*"), folder
    )
    run_journal.append({})
    return log_df


class ChangeRate:
    """Counts of distinct inserts, updates and deletes per join side and UTC hour."""

    def __init__(self, folder: Folder, key: str):
        self.folder = folder
        self.key = key
        self._seen = folder / "seen"

    def update(self, streams: Sequence[DataFrame]) -> None:
        """Update the counts with the changes received since the last call."""
        changes_df = union_feeds(streams, self.key).selectExpr(
            f"{utc_hour(TIMESTAMP)} AS hour_start",
            VERSION,
            SIDE,
            quote(self.key),
            CHANGE_TYPE,
        )
        drain(
            changes_df,
            self.folder / "progress",
            lambda batch_df, _: self._count(batch_df),
        )

    def read(self) -> DataFrame:
        """Return one row per join side and hour with at least one change of any type."""
        return Subtotals(KeyedTable(self._seen), HOURLY_COUNTS).read()

    def _count(self, batch_df: DataFrame) -> None:
        """Insert unseen changes and recompute the affected hours, so duplicates count only once."""

        def build_hourly_layout() -> Layout:
            return fit_extract(batch_df, "hour_start").layout.open_ended(
                MICROS_PER_HOUR
            )

        seen_table = KeyedTable.open_or_start(
            self._seen, batch_df.schema, batch_df.columns, build_hourly_layout
        )
        Subtotals(seen_table, HOURLY_COUNTS).update(seen_table.insert_missing(batch_df))


class PartnerWait:
    """Join latency per new key: its first insert time on each side and the delay between them."""

    def __init__(self, folder: Folder, key: str):
        self.folder = folder
        self.key = key
        self._arrivals = folder / "arrivals"

    def update(self, left_df: DataFrame, right_df: DataFrame) -> None:
        """Record the inserts received on both streams since the last call."""
        inserts_df = union_feeds([left_df, right_df], self.key).filter(
            f"{CHANGE_TYPE} = '{INSERT}'"
        )
        timestamp_exprs = (
            f"IF({SIDE} = {side}, {TIMESTAMP}, NULL) AS inserted{side}"
            for side in (1, 2)
        )
        drain(
            inserts_df.selectExpr(quote(self.key), *timestamp_exprs),
            self.folder / "progress",
            lambda batch_df, _: accumulate(
                self._arrivals, batch_df, self.key, self._earliest
            ),
        )

    def read(self, loads: Sequence[DataFrame]) -> DataFrame:
        """Return one row per inserted key not in ``loads``. The wait is null for unmatched keys."""
        loaded_keys_df = reduce(
            DataFrame.union, (df.select(quote(self.key)) for df in loads)
        )
        new_keys_df = (
            KeyedTable(self._arrivals)
            .read()
            .join(loaded_keys_df, self.key, "left_anti")
        )
        wait_sql = whole_seconds_between("inserted1", "inserted2")
        return new_keys_df.selectExpr("*", f"{wait_sql} AS wait_seconds")

    def _earliest(self, arrivals_df: DataFrame) -> DataFrame:
        min_exprs = (
            F.expr(f"min(inserted{side}) AS inserted{side}") for side in (1, 2)
        )
        return arrivals_df.groupBy(quote(self.key)).agg(*min_exprs)
