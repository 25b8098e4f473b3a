"""Change buffering that lets several batches share one rewrite of a table's range partitions."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshjoin.operators.changes import CHANGE_TYPE, live_rows
from freshjoin.sources.feed import FEED_FIELDS
from freshjoin.sources.layout import Extract
from freshjoin.sources.ranges import create_empty_df
from freshjoin.sources.table import KeyedTable, KeyScope

# Merge once the buffer exceeds both a fraction of the affected partitions' size and a fixed size.
MERGE_THRESHOLD_RATIO = 0.25
MERGE_THRESHOLD_BYTES = 1 << 20


class DeferredChanges:
    """Buffer of the latest unmerged change per key, for tables whose rows never change partition.

    Merging a few scattered keys can rewrite most of a table, so each batch rewrites only the
    buffer instead. Changes are persisted until they are merged, so an interruption loses none.
    """

    def __init__(self, table: KeyedTable):
        self.table = table
        self.home = table.load_folder / "deferred"
        self._schema = StructType([*table.schema, FEED_FIELDS[CHANGE_TYPE]])

    def add(self, changes_df: DataFrame) -> None:
        """Upsert changes (one per key) into the buffer and flush it if it exceeds the threshold."""
        buffer = self._open()
        buffer.upsert(changes_df)
        rewrite_bytes = self.table.files.size(buffer.files.stored())
        if buffer.files.size() > max(
            MERGE_THRESHOLD_BYTES, MERGE_THRESHOLD_RATIO * rewrite_bytes
        ):
            self.settle()

    def applied_to(self, base_df: DataFrame, scope: KeyScope) -> DataFrame:
        """Merge buffered changes into ``base_df`` on read, for at least the keys in ``scope``."""
        if not (buffer := self._waiting()):
            return base_df
        table = self.table
        buffered_df = buffer.read(scope if buffer.layout == table.layout else None)
        changes_df = table.thinned(buffered_df, scope)
        unchanged_df = table.matching(
            base_df, dataclasses.replace(scope, keys=changes_df), "left_anti"
        )
        return unchanged_df.unionByName(live_rows(changes_df))

    def settle(self) -> None:
        """Flush buffered changes into the table. Safe to retry after an interruption."""
        if buffer := self._waiting():
            table, changes_df = self.table, buffer.read()
            table.replace(table.locate(changes_df), live_rows(changes_df))
            empty_df = create_empty_df(table.spark, buffer.schema)
            buffer.overwrite(Extract(empty_df, table.key, table.layout, size=0))

    def _waiting(self) -> KeyedTable | None:
        if not KeyedTable.exists(self.home):
            return None
        buffer = self._open()
        return buffer if buffer.files.stored() else None

    def _open(self) -> KeyedTable:
        table = self.table
        buffer = KeyedTable.open_or_start(
            self.home, self._schema, table.key, lambda: table.layout
        )
        buffer.files.check_whole()
        buffer.add_columns(table.schema)
        return buffer
