"""The two phases of an incremental refresh: consuming source changes and joining the changed keys.

A refresh from side A computes ``view[k] = A_new[k] JOIN B_now[k]`` for every changed key ``k``.
The other sides are read in their current state, so an unmatched change produces no output until
the matching change on the other side is processed. Once every feed is drained, the view equals
a full recompute, regardless of refresh order.
"""

import dataclasses
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from freshjoin.functions.sql_text import quote
from freshjoin.operators.changes import (
    drop_preimages,
    get_latest_changes,
    live_rows,
    strip_change_columns,
)
from freshjoin.plans.source import Source
from freshjoin.plans.spec import JoinSpec
from freshjoin.sources.deferred import DeferredChanges
from freshjoin.sources.table import KeyedTable, KeyScope, compute_key_scopes
from freshjoin.streaming.drain import drain_streams
from freshjoin.streaming.progress import StreamProgress
from freshjoin.streaming.replica import ChangeSet, Replica, absorb

Batches = Mapping[str, DataFrame]
ChangeSets = Mapping[str, ChangeSet]


def consume_feeds(
    sources: Mapping[str, Source],
    progress: Mapping[str, StreamProgress],
    batch_handler: Callable[[Batches], object],
    starting_version: int | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream unprocessed changes for each side in ``progress`` to ``batch_handler``, then stop."""
    start_time, streams = time.time(), {}
    for side, side_progress in progress.items():
        feed = sources[side].feed
        first_version = side_progress.starting_version(starting_version)
        if not sources[side].is_copy or feed.has_started():
            streams[side] = (
                feed.stream(first_version, files_per_batch),
                side_progress.checkpoint,
            )

    def process_batches(batches: Batches) -> set[str]:
        batch_handler(batches)
        return set(batches)

    for side in set().union(*drain_streams(streams, process_batches)):
        progress[side].runs.append({"started": start_time})


def reduce_batches(
    spec: JoinSpec,
    sources: Mapping[str, Source],
    follower: Callable[[ChangeSets], object],
    batches: Batches,
    defer: bool = False,
) -> None:
    """Deduplicate each batch to the latest change per key and pass the results to ``follower``.

    Replicas also drop stale changes and either apply the rest to their own table or defer them.
    """
    captured_changes, replica_batches = {}, {}
    for side, batch_df in batches.items():
        table = sources[side].table
        if sources[side].is_copy:
            replica_batches[side] = (
                Replica(table, defer=defer),
                drop_preimages(batch_df),
            )
        else:
            captured_changes[side] = ChangeSet(
                get_latest_changes(batch_df, table.key), sources[side].places(batch_df)
            )

    def forward_changes(replica_changes: Sequence[ChangeSet]) -> None:
        follower(captured_changes | dict(zip(replica_batches, replica_changes)))

    if replica_batches:
        absorb(
            dict(replica_batches.values()),
            forward_changes,
            follower_reads_tables=not spec.direct_side(batches),
        )
    else:
        follower(captured_changes)


def join_changed_keys(
    spec: JoinSpec,
    sources: Mapping[str, Source],
    view: KeyedTable,
    change_sets: ChangeSets,
    keep_deleted: bool = False,
) -> tuple[KeyScope, DataFrame]:
    """Return the scope of view rows invalidated by the changes, and their replacement rows."""
    direct_side = spec.direct_side(change_sets)
    inputs = {}
    if direct_side:
        extract_rows = strip_change_columns if keep_deleted else live_rows
        inputs[direct_side.name] = extract_rows(change_sets[direct_side.name].changes)
        changed_keys_df = change_sets[direct_side.name].places
    else:
        join_key_dfs = (
            change_set.places.select(quote(spec.join_col))
            for change_set in change_sets.values()
        )
        changed_keys_df = reduce(DataFrame.union, join_key_dfs)

    lookup_sides = [side for side in spec.sides if side is not direct_side]
    tables = [sources[side.name].table for side in lookup_sides]
    stale_scope, *scopes = compute_key_scopes(changed_keys_df, [view, *tables])
    # Filtering one required side to exactly the changed keys restricts the whole join to those keys.
    driving_side = (
        direct_side if direct_side and not direct_side.optional else spec.sides[0]
    )
    for side, table, scope in zip(lookup_sides, tables, scopes):
        filter_to_scope = (
            table.matching if side is driving_side or side.totals else table.thinned
        )
        current_df = DeferredChanges(table).applied_to(table.read_by_name(scope), scope)
        inputs[side.name] = filter_to_scope(current_df, scope)

    joined_df = spec.build(inputs, get_known_hot_keys(sources[spec.grain.name].table))
    if keep_deleted:
        keys_df = joined_df.selectExpr(*map(quote, changed_keys_df.columns)).distinct()
        stale_scope = dataclasses.replace(stale_scope, keys=keys_df)
    return stale_scope, joined_df


def get_known_hot_keys(table: KeyedTable) -> Sequence[int] | None:
    """Return the hot join keys in the table's layout, or None if it stores only their hashes."""
    is_integer = isinstance(table.schema[table.layout.column].dataType, IntegralType)
    return table.layout.hot if is_integer else None
