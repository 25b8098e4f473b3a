"""Table replication that tolerates duplicate, late and out-of-order changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from freshjoin.concurrency import run_concurrently
from freshjoin.functions.sql_text import quote, struct_of
from freshjoin.operators.changes import (
    BY_VERSION,
    drop_preimages,
    latest_per_key,
    live_rows,
)
from freshjoin.sources.deferred import DeferredChanges
from freshjoin.sources.feed import FEED_FIELDS, ChangeFeed
from freshjoin.sources.folder import Folder
from freshjoin.sources.layout import Extract, fit_extract
from freshjoin.sources.scratch import staged
from freshjoin.sources.table import KeyedTable
from freshjoin.streaming.drain import drain

FEED_ORDER = StructType([FEED_FIELDS[name] for name in BY_VERSION])
POSITION_COLUMN = "_position"
PREVIOUS_COLUMN = "_former"


@dataclass(frozen=True)
class ChangeSet:
    """The latest change per key, with the rows' current and previous locators in ``places``.

    A locator is a row's key and layout column value. A row that moves has two locators.
    """

    changes: DataFrame
    places: DataFrame


class Replica:
    """A table that tracks the position of the last change applied to each key.

    This state prevents a stale change from overwriting a newer row or restoring a deleted key,
    however late it arrives. Positions are kept in a narrow, range-partitioned table, so unlike
    streaming state, only the partitions a batch touches are read. If rows can move between
    partitions, that table also indexes the current location of every key, which avoids a scan.
    """

    def __init__(
        self, table: KeyedTable, order: StructType = FEED_ORDER, defer: bool = False
    ):
        """Open or create the positions table. ``order`` defines the columns of a position.

        With ``defer``, applied changes may be buffered as ``DeferredChanges`` for a later rewrite.
        """
        self.table = table
        self.defer = defer
        self.order = order.names
        self.positions = self._open_positions(table.load_folder / "positions", order)

    def follow(self, feed: ChangeFeed, files_per_batch: int | None = None) -> None:
        """Apply the feed's changes since the last call, including deletes."""
        if feed.has_started():
            stream_df = drop_preimages(feed.stream(files_per_batch=files_per_batch))
            drain(
                stream_df,
                self.table.load_folder / "progress",
                lambda batch_df, _: absorb({self: batch_df}),
            )

    @contextmanager
    def changes_in(self, batch_df: DataFrame) -> Iterator[ChangeSet]:
        """Stage and yield the batch's latest change per key, unless a newer one was applied."""
        self.positions.recover()
        with staged(self._not_outdated(batch_df)) as changes_df:
            yield ChangeSet(changes_df.drop(PREVIOUS_COLUMN), self._places(changes_df))

    def apply(self, change_set: ChangeSet) -> None:
        """Merge any deferred changes and then ``change_set``, or buffer it if ``defer`` is set."""
        deferred = DeferredChanges(self.table)
        if self.defer:
            deferred.add(change_set.changes)
            return
        deferred.settle()
        self.table.replace(
            self.table.locate(change_set.places), live_rows(change_set.changes)
        )

    def remember(self, change_set: ChangeSet) -> None:
        """Upsert the position of each change into the positions table."""
        position_sql = f"{struct_of(self.order)} AS {POSITION_COLUMN}"
        self.positions.upsert(change_set.changes.selectExpr("*", position_sql))

    def cluster_positions(self) -> None:
        """Recluster the positions table after the main table has been reclustered."""
        if self.table.rows_can_move:
            self.positions.cluster()
        else:
            self.positions.recover()
            positions_df = self.positions.read()
            self.positions.overwrite(
                Extract(positions_df, self.table.key, self.table.layout)
            )

    def _open_positions(self, home: Folder, order: StructType) -> KeyedTable:
        table = self.table
        if table.rows_can_move and not KeyedTable.exists(home):
            locators_df = table.read().selectExpr(*map(quote, table.place_columns))
            initial_positions_df = locators_df.withColumn(
                POSITION_COLUMN, F.lit(None).cast(order)
            )
            return KeyedTable.load(home, fit_extract(initial_positions_df, table.key))
        fields = [
            *(table.schema[name] for name in table.key),
            StructField(POSITION_COLUMN, order),
        ]
        return KeyedTable.open_or_start(
            home, StructType(fields), table.key, lambda: table.layout
        )

    def _not_outdated(self, batch_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(batch_df, self.table.key, self.order)
        if not self.table.rows_can_move and not self.positions.files.stored():
            return latest_df
        scope = self.positions.scope_of(batch_df)
        columns = [*map(quote, self.table.key), POSITION_COLUMN]
        if self.table.rows_can_move:
            columns.append(
                f"{struct_of(self.table.place_columns)} AS {PREVIOUS_COLUMN}"
            )
        positions_df = self.positions.thinned(
            self.positions.read(scope), scope
        ).selectExpr(*columns)
        return (
            latest_df.join(positions_df, self.table.key, "left")
            .filter(
                f"{POSITION_COLUMN} IS NULL OR {struct_of(self.order)} >= {POSITION_COLUMN}"
            )
            .drop(POSITION_COLUMN)
        )

    def _places(self, changes_df: DataFrame) -> DataFrame:
        locators_df = changes_df.selectExpr(*map(quote, self.table.place_columns))
        if not self.table.rows_can_move:
            return locators_df
        return locators_df.union(
            changes_df.filter(f"{PREVIOUS_COLUMN} IS NOT NULL").selectExpr(
                f"{PREVIOUS_COLUMN}.*"
            )
        )


def absorb(
    batches: Mapping[Replica, DataFrame],
    follower: Callable[[list[ChangeSet]], object] | None = None,
    follower_reads_tables: bool = False,
) -> None:
    """Apply a batch to each replica concurrently and pass the change sets to ``follower``.

    A change at the recorded position is reapplied, so replaying the same batches after a failure
    at any point completes all writes. Recording positions discards only the previous locators, so
    the positions table is written last if rows can move between partitions.
    """
    spark = next(iter(batches)).table.spark
    with ExitStack() as stack:
        staging_actions = [
            partial(stack.enter_context, r.changes_in(df)) for r, df in batches.items()
        ]
        change_sets = run_concurrently(spark, staging_actions)
        apply_phase = []
        follower_phase = []
        final_phase = []
        for replica, change_set in zip(batches, change_sets):
            apply_phase.append(partial(replica.apply, change_set))
            phase = final_phase if replica.table.rows_can_move else apply_phase
            phase.append(partial(replica.remember, change_set))
        if follower:
            (follower_phase if follower_reads_tables else apply_phase).append(
                partial(follower, change_sets)
            )
        for writes in (apply_phase, follower_phase, final_phase):
            run_concurrently(spark, writes)
