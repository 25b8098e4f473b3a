"""A persisted source: a keyed table with its change feed, receipt log and version history."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import ConfigurationError, NotLoadedError
from freshjoin.functions.sql_text import is_in, quote
from freshjoin.operators import deliveries as raw_rows
from freshjoin.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    VERSION,
    capture_changes,
    diff_tables,
    drop_preimages,
    get_latest_changes,
    live_rows,
    pairs_to_changes,
)
from freshjoin.operators.deliveries import ARRIVAL_ORDER, DELIVERY, REASON, RECEIVED
from freshjoin.operators.upsert import check_batch, conform_to_schema
from freshjoin.sources.deferred import DeferredChanges
from freshjoin.sources.feed import ChangeFeed, PublishedFeed, feed_schema
from freshjoin.sources.folder import Folder
from freshjoin.sources.history import History, Version
from freshjoin.sources.journal import Journal
from freshjoin.sources.layout import Extract
from freshjoin.sources.ranges import create_empty_df
from freshjoin.sources.receipts import RUN_COLUMN, ReceiptLog
from freshjoin.sources.scratch import cached, snapshot
from freshjoin.sources.table import (
    EMPTY_MERGE_RESULT,
    KeyedTable,
    MergeResult,
    KeyScope,
)
from freshjoin.streaming.replica import Replica

MERGE = "merge"


class PendingWrite(NamedTuple):
    """Persisted change rows and their versions, not yet merged into the table."""

    changes: DataFrame
    versions: Sequence[Version]
    operation: str = MERGE
    scope: KeyScope | None = None


class Source:
    """One side of a join.

    A source is either written directly through upserts, with optional change capture, or is a
    replica of an external table, kept in sync through that table's ``upstream`` change feed.

    With change capture enabled, a write publishes its change rows and then merges the published
    rows, so the table and feed stay consistent even for nondeterministic values. If a job is
    interrupted between the two steps, the next job that uses the source completes the merge.
    """

    def __init__(self, table: KeyedTable):
        self.table = table
        self.spark = table.spark
        self.history = History(table.load_folder / "history")
        self._begun = Journal(table.load_folder / "begun")

    @classmethod
    def load(
        cls,
        table_folder: Folder,
        extract: Extract,
        name: str | None = None,
        upstream: Folder | None = None,
        labels: Collection[str] = (),
    ) -> Source:
        """Write a full extract as a clustered table, replacing any existing rows, changes and history.

        ``labels`` lists the integer columns whose raw values must consist of plain digits.
        """
        table_folder.require_atomic_renames()
        properties = {
            "capture": False,
            "upstream": upstream and upstream.qualified,
            "labels": [column for column in extract.rows.columns if column in labels],
        }
        source = cls(KeyedTable.load(table_folder, extract, name, properties))
        row_count = (
            source.table.read().count() if extract.size is None else extract.size
        )
        source.history.record("load", inserted=row_count)
        return source

    @classmethod
    def open(cls, table_folder: Folder) -> Source:
        """Open an existing source from its persisted state."""
        source = cls(KeyedTable(table_folder))
        if source.history.is_empty():
            raise NotLoadedError(f"the full load into {table_folder} did not finish")
        return source

    @property
    def is_copy(self) -> bool:
        """Whether the source is replicated from an upstream feed rather than written directly."""
        return self.table.properties["upstream"] is not None

    @property
    def captures_changes(self) -> bool:
        """Whether writes are published to the source's own change feed."""
        return self.table.properties["capture"]

    @property
    def feed(self) -> ChangeFeed:
        """Changes since the full load: the upstream feed for a replica, otherwise the captured feed."""
        if not self.is_copy:
            return self._captured
        upstream = Folder(self.spark, self.table.properties["upstream"])
        return ChangeFeed(upstream, feed_schema(self.table.schema))

    def receipts(self) -> DataFrame:
        """Return the outcome of every distinct raw row received so far; see ``ReceiptLog``."""
        return self._receipts.read(
            [entry["version"] for entry in self.history.raw_upserts()]
        )

    def quarantine(self) -> DataFrame:
        """Return invalid and superseded raw rows with the rejection reason and original row as JSON."""
        return (
            self.receipts()
            .filter(f"{REASON} IS NOT NULL")
            .select(*ARRIVAL_ORDER, REASON, RECEIVED)
        )

    def places(self, changes_df: DataFrame) -> DataFrame:
        """Return the keys that locate changed rows, including preimages only if updates can move rows."""
        images_df = (
            changes_df if self.table.rows_can_move else drop_preimages(changes_df)
        )
        return images_df.selectExpr(*map(quote, self.table.place_columns))

    def enable_capture(self) -> None:
        """Enable change capture for subsequent writes. Earlier writes are not backfilled."""
        self._begin()
        if not self.captures_changes:
            self.table.set_properties(capture=True)
            self.history.record("enable_capture")

    def cluster(self, ranges: int | None = None) -> None:
        """Recluster the table to fit its current key distribution. No changes are published."""
        self.recover()
        self.table.cluster(ranges)
        if self.is_copy:
            Replica(self.table).cluster_positions()
        self.history.record("cluster")

    def catch_up(self) -> None:
        """Sync a replica with its upstream feed without refreshing any view."""
        if not self.is_copy:
            raise ConfigurationError(f"{self.table.home} follows no upstream feed")
        if self.table.rows_can_move:
            raise ConfigurationError(
                "a view must see where rows move from; refresh it instead"
            )
        self.recover()
        Replica(self.table).follow(self.feed)

    def upsert(self, rows: DataFrame, delivery: int | None = None) -> MergeResult:
        """Upsert a batch, rejecting it entirely if it has a null key, duplicate key or invalid value.

        Columns are matched by name and cast to the table's types. Passing a ``delivery`` number
        makes the write idempotent.
        """
        self._begin()
        if not (versions := self.history.number(delivery)):
            return EMPTY_MERGE_RESULT
        table = self.table
        upserts_df = _with_version(conform_to_schema(rows, table.schema), versions)
        validate = partial(check_batch, rows, table.schema, table.key)
        _, scope = run_concurrently(
            self.spark, [validate, partial(table.scope_of, upserts_df)]
        )
        changes_df = capture_changes(
            table.matching(table.read(scope), scope), upserts_df, table.key
        )
        return self.merge(self._publish(changes_df, versions, scope=scope))

    def apply_deliveries(
        self, raw_df: DataFrame, deliveries: Sequence[int] | None = None
    ) -> MergeResult:
        """Upsert unprocessed raw rows in ascending delivery order, with one version per delivery.

        Every row gets a receipt, which distinguishes redelivered rows from late-arriving ones. Late
        rows form a new version unless a newer raw row was applied for the same key, so the final
        table matches in-order processing. Multiple deliveries share one rewrite but publish the
        same changes as if applied individually.
        """
        return self.merge(self.publish_deliveries(raw_df, deliveries))

    def publish_deliveries(
        self, raw_df: DataFrame, deliveries: Sequence[int] | None = None
    ) -> PendingWrite:
        """Write receipts and publish changes without merging; the first phase of ``apply_deliveries``."""
        self._begin()
        table = self.table
        batch_df, pending_deliveries, prior_receipts_df = self._unseen(
            raw_df, deliveries
        )
        if not (versions := self.history.number_run(pending_deliveries)):
            return PendingWrite(create_empty_df(self.spark, self._captured.schema), [])
        version_numbers = [version.number for version in versions]
        run_expr = f"{versions[0].run} AS {RUN_COLUMN}"
        with cached(
            raw_rows.validate_rows(batch_df, table.schema, table.key, table.labels)
        ) as validated_df:
            scope = table.scope_of(raw_rows.drop_invalid_rows(validated_df))
            existing_df = table.matching(table.read(scope), scope)
            outcomes_df = raw_rows.classify_upsert_outcomes(
                validated_df, existing_df, table.key, prior_receipts_df
            )
            self._receipts.write(
                _with_version(outcomes_df, versions).selectExpr("*", run_expr),
                version_numbers,
            )
        pairs_df = self._receipts.read(version_numbers)
        return self._publish(
            pairs_to_changes(pairs_df, keep=[VERSION]), versions, scope=scope
        )

    def reload(self, rows: DataFrame) -> MergeResult:
        """Sync the table to a newer full extract, committing only the differences as one version."""
        self._begin()
        check_batch(rows, self.table.schema, self.table.key)
        extract_df = conform_to_schema(rows, self.table.schema)
        return self.commit(
            diff_tables(self.table.read(), extract_df, self.table.key), "reload"
        )

    def commit(
        self, changes_df: DataFrame, operation: str, after: int | None = None
    ) -> MergeResult:
        """Publish and merge precomputed change rows as one version greater than ``after``."""
        self._begin()
        versions = self.history.number(after=after)
        return self.merge(
            self._publish(_with_version(changes_df, versions), versions, operation)
        )

    def merge(self, write: PendingWrite) -> MergeResult:
        """Apply pending changes and record their versions; the second phase of every write."""
        if not write.versions:
            return EMPTY_MERGE_RESULT
        table, changes_df = self.table, write.changes

        def apply_changes() -> MergeResult:
            is_multi_version = len(write.versions) > 1
            latest_df = (
                get_latest_changes(changes_df, table.key)
                if is_multi_version
                else drop_preimages(changes_df)
            )
            changed_keys_df = self.places(changes_df)
            scope = write.scope or table.locate(changed_keys_df)
            return table.replace(
                dataclasses.replace(scope, keys=changed_keys_df), live_rows(latest_df)
            )

        counts_df = changes_df.groupBy(VERSION, CHANGE_TYPE).count()
        result, count_rows = run_concurrently(
            self.spark, [apply_changes, counts_df.collect]
        )
        counts = {
            (version, change_type): count for version, change_type, count in count_rows
        }
        for version in filter(self.history.lacks, write.versions):
            self.history.record(
                write.operation,
                version,
                inserted=counts.get((version.number, INSERT), 0),
                updated=counts.get((version.number, POSTIMAGE), 0),
                deleted=counts.get((version.number, DELETE), 0),
                ranges=result.ranges,
            )
        return result

    def recover(self) -> None:
        """Merge any changes published by an interrupted job and flush a replica's deferred changes."""
        self.table.recover()
        if self.is_copy:
            DeferredChanges(self.table).settle()
        if write_intent := self._begun.last():
            *_, last_version = versions = [
                Version(*version) for version in write_intent["versions"]
            ]
            if self.history.lacks(last_version) and self._captured.has(
                last_version.number
            ):
                changes_df = self._captured.read_publication(last_version.number)
                self.merge(
                    PendingWrite(changes_df, versions, write_intent["operation"])
                )

    @property
    def _captured(self) -> PublishedFeed:
        return PublishedFeed(self.table.load_folder / "feed", self.table.schema)

    @property
    def _receipts(self) -> ReceiptLog:
        return ReceiptLog(
            self.table.load_folder / "receipts", self.table.schema, self.table.key
        )

    def _begin(self) -> None:
        if self.is_copy:
            raise ConfigurationError(
                f"{self.table.home} changes only through its upstream feed"
            )
        self.table.home.require_atomic_renames()
        self.recover()

    def _unseen(
        self, raw_df: DataFrame, deliveries: Sequence[int] | None
    ) -> tuple[DataFrame, list[int], DataFrame | None]:
        """Return raw rows without a receipt, their delivery numbers and prior receipts for comparison."""
        delivery_numbers = (
            raw_rows.list_delivery_numbers(raw_df)
            if deliveries is None
            else sorted(set(deliveries))
        )
        batch_df = raw_df.filter(is_in(DELIVERY, delivery_numbers))
        if not delivery_numbers or not (
            entries := self.history.raw_upserts(since_delivery=delivery_numbers[0])
        ):
            return batch_df, delivery_numbers, None
        receipts_df = self._receipts.read([entry["version"] for entry in entries])
        unprocessed_df = snapshot(
            batch_df.join(
                receipts_df.select(*ARRIVAL_ORDER), list(ARRIVAL_ORDER), "left_anti"
            )
        )
        return (
            unprocessed_df,
            raw_rows.list_delivery_numbers(unprocessed_df),
            receipts_df,
        )

    def _publish(
        self,
        rows: DataFrame,
        versions: list[Version],
        operation: str = MERGE,
        scope: KeyScope | None = None,
    ) -> PendingWrite:
        """Materialize change rows in the feed, or in scratch storage if change capture is disabled."""
        if not self.captures_changes:
            return PendingWrite(snapshot(rows), versions, operation, scope)
        version_numbers = [version.number for version in versions]
        feed = self._captured
        self._begun.append({"versions": versions, "operation": operation})
        feed.publish(rows, version_numbers)
        return PendingWrite(
            feed.read_publication(version_numbers[-1]), versions, operation, scope
        )


def _with_version(rows: DataFrame, versions: Sequence[Version]) -> DataFrame:
    """Add the version column, looking it up by each row's delivery if there are multiple versions."""
    map_entries = ", ".join(
        f"{version.delivery}, {version.number}L" for version in versions
    )
    version_expr = (
        f"map({map_entries})[{DELIVERY}]"
        if len(versions) > 1
        else f"{versions[0].number}L"
    )
    return rows.selectExpr("*", f"{version_expr} AS {VERSION}")
