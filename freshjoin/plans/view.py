"""A materialized join view that is maintained incrementally from its sources' change feeds."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import ConfigurationError, OutOfDateError
from freshjoin.functions.sql_text import quote, struct_of
from freshjoin.operators.audits import find_drift
from freshjoin.operators.changes import drop_preimages, get_latest_changes
from freshjoin.operators.ordering import filter_by_min_key
from freshjoin.plans.full_join import full_join, one_task_per_span
from freshjoin.plans.incremental import (
    Batches,
    ChangeSets,
    consume_feeds,
    join_changed_keys,
    get_known_hot_keys,
    reduce_batches,
)
from freshjoin.plans.join_feed import ViewCapture
from freshjoin.plans.source import Source
from freshjoin.plans.spec import VIEW_NAME, JoinSpec
from freshjoin.session import session_setting
from freshjoin.sources import catalog
from freshjoin.sources.feed import PublishedFeed, check_feed
from freshjoin.sources.folder import Folder
from freshjoin.sources.layout import WriteDistribution, Extract, check_extract
from freshjoin.sources.ranges import create_empty_df
from freshjoin.sources.scratch import snapshot
from freshjoin.sources.subtotals import Subtotals
from freshjoin.sources.table import KeyedTable, MergeResult, KeyScope
from freshjoin.streaming.drain import preview
from freshjoin.streaming.progress import StreamProgress
from freshjoin.streaming.replica import ChangeSet, Replica

ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


class JoinView:
    """A materialized join and its sources under one storage root. Its jobs run one at a time."""

    def __init__(self, root: Folder, table: KeyedTable, sources: Mapping[str, Source]):
        self.root = root
        self.spark = root.spark
        self.table = table
        self.spec = JoinSpec.from_dict(table.properties["spec"])
        self.sources = dict(sources)

    @classmethod
    def create(
        cls,
        root: Folder,
        namespace: str,
        spec: JoinSpec,
        loads: Mapping[str, DataFrame],
        upstreams: Mapping[str, Folder] | None = None,
        ranges: int | None = None,
        presorted: bool | Collection[str] = False,
        labels: Collection[str] = (),
    ) -> JoinView:
        """Create the view with a full load. Rerunning resets its rows, changes and checkpoints.

        Every extract is validated before anything is written. The sources are then saved as catalog
        tables clustered on the join column, and their join is materialized as ``joined``. Change
        capture is enabled last so that the feeds start empty. A side listed in ``upstreams``
        becomes a replica that consumes the feed exported there. ``presorted`` skips the shuffle
        for all extracts, or the named ones, when they are already range-partitioned on the join
        column, as those read from another materialized view are.
        ``labels`` names the integer columns that must contain only digits in raw deliveries.
        """
        spark = root.spark
        root.require_atomic_renames()
        upstreams = {
            spec.side(side).name: feed for side, feed in (upstreams or {}).items()
        }
        spec.check(loads)
        check = partial(check_extract, cluster_on=spec.join_col, ranges=ranges)
        checks = [
            partial(check, loads[s.name], s.row_key or spec.join_col)
            for s in spec.sides
        ]
        checks += [
            partial(check_feed, path, loads[side].schema)
            for side, path in upstreams.items()
        ]
        extracts = run_concurrently(spark, checks)[: len(spec.sides)]
        for name in spec.names if presorted is True else presorted or ():
            idx = spec.sides.index(spec.side(name))
            extracts[idx] = dataclasses.replace(
                extracts[idx], arrangement=WriteDistribution.KEEP
            )

        catalog.create_namespace(namespace, root)
        load = partial(Source.load, labels=labels)
        load_tasks = [
            partial(
                load, root / name, extract, f"{namespace}.{name}", upstreams.get(name)
            )
            for name, extract in zip(spec.names, extracts)
        ]
        sources = dict(zip(spec.names, run_concurrently(spark, load_tasks)))

        properties = {
            "spec": dataclasses.asdict(spec),
            "built_from": _get_load_ids(sources),
        }
        view_dir, name = root / VIEW_NAME, f"{namespace}.{VIEW_NAME}"
        write_view = partial(
            KeyedTable.load, view_dir, _build_full_join(spec, sources), name, properties
        )
        replica_tasks = [
            partial(Replica, s.table) for s in sources.values() if s.is_copy
        ]
        with session_setting(spark, ALL_JOIN_KEYS_SETTING, "false"), one_task_per_span(
            spark
        ):
            view = cls(
                root, run_concurrently(spark, [write_view, *replica_tasks])[0], sources
            )
        view._update_summary()
        run_concurrently(
            spark, [s.enable_capture for s in sources.values() if not s.is_copy]
        )
        return view

    @classmethod
    def open(cls, root: Folder) -> JoinView:
        """Reopen tables, settings and checkpoints, and register tables missing from the catalog."""
        table = KeyedTable(root / VIEW_NAME)
        sources = {
            name: Source.open(root / name) for name in table.properties["built_from"]
        }
        tables = [table, *(source.table for source in sources.values())]
        catalog.create_namespace(table.name.rpartition(".")[0], root)
        run_concurrently(
            root.spark, [partial(t.register, rescan=False) for t in tables]
        )
        return cls(root, table, sources)

    def source(self, side: str) -> Source:
        """Return a side's source, or raise ``InvalidJoinError`` if the side is unknown."""
        return self.sources[self.spec.side(side).name]

    def read(self) -> DataFrame:
        """Read the materialized view."""
        return self.table.read()

    def recompute(self) -> DataFrame:
        """Return the expected view contents by recomputing the join from the current sources."""
        inputs = {name: source.table.read() for name, source in self.sources.items()}
        df = self.spec.build(
            inputs, get_known_hot_keys(self.sources[self.spec.grain.name].table)
        )
        return df.selectExpr(*map(quote, self.table.schema.names))

    def summary(self) -> DataFrame:
        """Read the materialized aggregates defined by ``JoinSpec.summary``."""
        if not self.spec.summary:
            raise ConfigurationError(f"the view in {self.root} keeps no summary")
        return Subtotals(self.table, self.spec.summary).read()

    @property
    def captures_changes(self) -> bool:
        """Whether change capture is enabled for the view."""
        return self.table.properties.get("capture", False)

    @property
    def feed(self) -> PublishedFeed:
        """The view's change feed since ``enable_capture``. Other views can consume its location."""
        return ViewCapture(self.table).feed

    def enable_capture(self) -> None:
        """Publish the changes of each later refresh, repair or rebuild as one ``feed`` version."""
        if not self.captures_changes:
            self.feed.location.create()
            self.table.set_properties(capture=True)

    def add_columns(self, side: str, columns: StructType) -> None:
        """Add columns to the schemas of a side and the view without rewriting any data.

        The new columns are null in existing rows, and refreshes resume from their checkpoints.
        Until this is called, a refresh ignores columns that exist only in the feed.
        """
        inputs = {
            name: create_empty_df(self.spark, s.table.schema)
            for name, s in self.sources.items()
        }
        new_cols = {field.name: F.lit(None).cast(field.dataType) for field in columns}
        inputs[side] = inputs[self.spec.side(side).name].withColumns(new_cols)
        # Alter the view first: after a crash in between, a refresh fails instead of losing data.
        self.table.add_columns(self.spec.build(inputs, hot=()).schema)
        self.source(side).table.add_columns(columns)

    def refresh(
        self,
        side: str | Sequence[str],
        starting_version: int | None = None,
        *,
        keep_deleted: bool = False,
        files_per_batch: int | None = None,
        on_merged: Callable[[MergeResult], object] | None = None,
    ) -> list[MergeResult]:
        """Stream the pending changes of one or more sides into the view, then stop.

        ``starting_version`` applies only to a side's first run; later runs use the checkpoint.
        With ``keep_deleted`` the refresh is upsert-only: a delete is merged like any other row
        image, and an unmatched change leaves the existing row in place. ``on_merged`` is called
        after each write to the view, before the checkpoint is committed.
        """
        results: list[MergeResult] = []

        def merge(change_sets: ChangeSets) -> None:
            results.append(self._merge(change_sets, keep_deleted))
            if on_merged:
                on_merged(results[-1])

        sides = [side] if isinstance(side, str) else list(side)
        if keep_deleted and not self.spec.direct_side(sides):
            raise ConfigurationError("keep_deleted needs a single side without totals")
        if starting_version is not None and len(sides) > 1:
            raise ConfigurationError(
                "each side has its own versions; refresh one at a time"
            )
        self._prepare(sides)
        self._consume(
            sides,
            merge,
            starting_version=starting_version,
            files_per_batch=files_per_batch,
        )
        return results

    def refresh_all(
        self, on_merged: Callable[[MergeResult], object] | None = None
    ) -> list[MergeResult]:
        """Refresh from all sides together, rewriting the view once instead of once per side."""
        return self.refresh(self.spec.names, on_merged=on_merged)

    def apply(self, batches: Batches, defer: bool = False) -> MergeResult:
        """Merge change batches from one or more sides, as ``refresh`` does for each micro-batch.

        Replicas whose rows can change join key are rejected: crash recovery requires replaying the
        exact same batch, which only a streaming checkpoint guarantees.

        With ``defer`` the view is merged as usual, but replica tables may lag until
        ``Source.recover``, which avoids rewriting them on every call.
        """
        for side in batches:
            if self.source(side).is_copy and self.source(side).table.rows_can_move:
                raise ConfigurationError(
                    f"refresh {side!r} with files_per_batch to bound batches"
                )
        self._prepare(list(batches), defer)
        results: list[MergeResult] = []
        reduce_batches(
            self.spec,
            self.sources,
            lambda changes: results.append(self._merge(changes)),
            batches,
            defer,
        )
        return results[0]

    def progress(self, side: str) -> StreamProgress:
        """Return a side's streaming progress. Reloading the view or the source resets it."""
        load_id = self.source(side).table.load_id
        return StreamProgress(self.table.load_folder / f"progress/{side}_{load_id}")

    def preview(
        self,
        side: str,
        bound: object,
        starting_version: int | None = None,
        keep_deleted: bool = False,
    ) -> DataFrame:
        """Dry-run a refresh for join keys at or above ``bound`` without modifying anything.

        ``action`` indicates whether a row would be an ``insert``, or an ``update`` or ``delete`` of
        the view row in ``replaces``. Checkpoints are ignored, so already merged changes appear too.
        """
        join_col = self.spec.join_col
        view_key = self.spec.view_key
        if self.spec.side(side).row_key or self.spec.side(side).totals:
            raise ConfigurationError(
                "only a side with one row per join key can be previewed"
            )
        stream_df = filter_by_min_key(
            self.source(side).feed.stream(starting_version), join_col, bound
        )
        feed_df = preview(drop_preimages(stream_df))
        changes = {
            side: ChangeSet(
                get_latest_changes(feed_df, join_col), feed_df.select(quote(join_col))
            )
        }
        scope, new_df = join_changed_keys(
            self.spec, self.sources, self.table, changes, keep_deleted
        )
        existing_df = self.table.matching(self.table.read(scope), scope).selectExpr(
            quote(view_key), f"{struct_of(self.table.schema.names)} AS replaces"
        )
        diff_df = new_df.selectExpr("*", "true AS _new").join(
            existing_df, view_key, "full"
        )
        action_expr = (
            "IF(replaces IS NULL, 'insert', IF(_new, 'update', 'delete')) AS action"
        )
        return diff_df.selectExpr("* EXCEPT (_new)", action_expr)

    def repair(self) -> DataFrame:
        """Reconcile the view with a full recompute, merging and reporting only rows that differ.

        Use this to recover after a source was replaced without change capture. The result contains
        the view's key and a ``problem`` column: ``missing``, ``stale`` or ``extra``.
        """
        self._reopen_sources()
        self._update_summary(*ViewCapture(self.table).recover().ranges)
        drift_df = snapshot(
            find_drift(self.read(), self.recompute(), self.spec.view_key)
        )
        before_df, after_df = (
            drift_df.filter(f"{state} IS NOT NULL").selectExpr(f"{state}.*")
            for state in ("before", "after")
        )
        self._replace(self.table.locate(before_df.union(after_df)), after_df)
        if self.table.properties["built_from"] != _get_load_ids(self.sources):
            self.table.set_properties(built_from=_get_load_ids(self.sources))
        return drift_df.selectExpr(quote(self.spec.view_key), "problem")

    def rebuild(self) -> None:
        """Recompute the entire view from the sources and advance past all pending changes."""
        self._reopen_sources()
        # Invalidate the view to block incremental refreshes until the rebuild completes.
        self.table.set_properties(built_from=dict.fromkeys(self.sources))
        self._consume(self.spec.names, follower=lambda _: None)
        if self.captures_changes:
            # Downstream consumers need row-level changes, so merge the diff instead of overwriting.
            self.repair()
            return
        spark = self.spark
        extract = _build_full_join(self.spec, self.sources)
        with session_setting(spark, ALL_JOIN_KEYS_SETTING, "false"), one_task_per_span(
            spark
        ):
            self.table.overwrite(extract, built_from=_get_load_ids(self.sources))
        self._update_summary()

    def _consume(
        self,
        sides: Sequence[str],
        follower: Callable[[ChangeSets], object],
        **read_options: int | None,
    ) -> None:
        process_batches = partial(reduce_batches, self.spec, self.sources, follower)
        progress = {side: self.progress(side) for side in sides}
        consume_feeds(self.sources, progress, process_batches, **read_options)

    def _merge(self, changes: ChangeSets, keep_deleted: bool = False) -> MergeResult:
        scope, new_df = join_changed_keys(
            self.spec, self.sources, self.table, changes, keep_deleted
        )
        return self._replace(scope, new_df)

    def _replace(self, scope: KeyScope, df: DataFrame) -> MergeResult:
        target = ViewCapture(self.table) if self.captures_changes else self.table
        result = target.replace(scope, df)
        self._update_summary(*scope.ranges)
        return result

    def _update_summary(self, *ranges: int) -> None:
        if self.spec.summary:
            Subtotals(self.table, self.spec.summary).update(ranges)

    def _reopen_sources(self) -> None:
        self.sources = {name: Source.open(self.root / name) for name in self.spec.names}
        for source in self.sources.values():
            source.recover()
            if not source.is_copy:
                source.enable_capture()

    def _prepare(self, changed_sides: Collection[str], defer: bool = False) -> None:
        """Raise if any source may have untracked changes, then recover interrupted upserts."""
        all_tracked = all(
            source.is_copy or source.captures_changes
            for source in self.sources.values()
        )
        if not all_tracked or self.table.properties["built_from"] != _get_load_ids(
            self.sources
        ):
            raise OutOfDateError(
                f"the view in {self.root} needs a repair or a rebuild first"
            )
        for side in self.spec.sides:
            source = self.sources[side.name]
            if defer and source.is_copy:
                source.table.recover()
            elif source.is_copy or side is not self.spec.direct_side(changed_sides):
                source.recover()


def _get_load_ids(sources: Mapping[str, Source]) -> dict[str, str]:
    return {name: source.table.load_id for name, source in sources.items()}


def _build_full_join(spec: JoinSpec, sources: Mapping[str, Source]) -> Extract:
    """Join the sources, read by path, using the layout of the most finely partitioned side."""
    return full_join(spec, {name: source.table for name, source in sources.items()})
