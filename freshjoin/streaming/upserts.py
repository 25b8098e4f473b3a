"""Streaming upserts of plain (non-CDC) rows into keyed tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshjoin.concurrency import run_concurrently
from freshjoin.functions.sql_text import Key, any_null, key_columns
from freshjoin.operators.changes import latest_per_key
from freshjoin.operators.deliveries import (
    ARRIVAL_ORDER,
    get_invalid_rows,
    get_valid_rows,
)
from freshjoin.sources.folder import Folder
from freshjoin.sources.layout import fit_extract
from freshjoin.sources.quarantine import Quarantine
from freshjoin.sources.table import KeyedTable
from freshjoin.streaming.drain import drain
from freshjoin.streaming.replica import Replica, absorb

BATCH_COLUMN = "_batch"


def upsert_deliveries(table: KeyedTable, raw_stream_df: DataFrame) -> Quarantine:
    """Upsert incoming raw delivery rows and return the quarantine that holds the invalid ones.

    For each key, the row with the highest delivery and sequence number is kept.
    """
    replica = Replica(
        table, StructType([raw_stream_df.schema[name] for name in ARRIVAL_ORDER])
    )
    quarantine = Quarantine(table.load_folder / "quarantine", BATCH_COLUMN)
    validation_args = (table.schema, table.key, table.labels)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = get_invalid_rows(batch_df, *validation_args).selectExpr(
            "*", f"{batch_id}L AS {BATCH_COLUMN}"
        )
        upsert_valid_rows = partial(
            absorb, {replica: get_valid_rows(batch_df, *validation_args)}
        )
        run_concurrently(
            table.spark, [upsert_valid_rows, partial(quarantine.write, invalid_df)]
        )

    drain(raw_stream_df, table.load_folder / "progress", upsert_batch)
    return quarantine


def accumulate(
    home: Folder,
    rows: DataFrame,
    key: Key,
    reduce_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally aggregate rows into the table in ``home``.

    ``reduce_rows`` must return one row per key and be insensitive to duplicates, like min or max.
    This makes calls idempotent and order-independent. The initial layout is fitted to the first
    batch, and the table is reclustered each time it grows about fourfold.
    """
    table = KeyedTable.open_or_start(
        home, rows.schema, key, lambda: fit_extract(rows, key).layout
    )
    result = table.combine(
        rows, lambda existing_df, new_df: reduce_rows(existing_df.unionByName(new_df))
    )
    # An interrupted job can leave this running count too low, which only delays reclustering.
    row_count = (
        table.properties.get("size", 0) + result.rows_written - result.rows_removed
    )
    table.set_properties(size=row_count)
    if table.layout.is_outgrown_by(row_count):
        table.cluster()


class LatestRows:
    """A table of the latest row per key in a stream. Composite keys are supported."""

    def __init__(self, folder: Folder, key: Key, order: Sequence[str]):
        self.folder = folder
        self.key = key_columns(key)
        self.order = order
        self.quarantine = Quarantine(folder / "quarantine", BATCH_COLUMN)

    def update(self, stream_df: DataFrame) -> None:
        """Merge the rows received since the last call, quarantining any with a null key column."""
        drain(stream_df, self.folder / "progress", self._merge)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return KeyedTable(self.folder / "latest").read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(f"NOT {any_null(self.key)}")
        null_key_df = batch_df.filter(any_null(self.key)).selectExpr(
            "*", f"{batch_id}L AS {BATCH_COLUMN}"
        )
        deduplicate = partial(latest_per_key, key=self.key, order=self.order)
        upsert_valid_rows = partial(
            accumulate, self.folder / "latest", valid_df, self.key, deduplicate
        )
        run_concurrently(
            self.folder.spark,
            [upsert_valid_rows, partial(self.quarantine.write, null_key_df)],
        )
