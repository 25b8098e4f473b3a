"""Point-in-time snapshots and history of tables and their join, built from loads and change feeds."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.periods import utc_day
from freshjoin.functions.sql_text import (
    Key,
    quote_columns,
    key_columns,
    quote,
    struct_of,
)
from freshjoin.operators.changed_keys import ChangedKeys
from freshjoin.operators.changes import (
    BY_TIME,
    BY_VERSION,
    CHANGE_TYPE,
    DELETE,
    FEED_COLUMNS,
    INSERT,
    IS_NOT_DELETE,
    PREIMAGE,
    TIMESTAMP,
    VERSION,
    get_current_rows,
    filter_changed_pairs,
    drop_preimages,
    pairs_to_changes,
    payload_columns,
    strip_change_columns,
    union_load_and_feed,
)
from freshjoin.operators.joins import join_sides, resolve_output_columns
from freshjoin.operators.timeline import (
    Timeline,
    apply_over_timelines,
    next_value,
    last_non_null_before,
    sum_before,
)

LOAD_VERSION = 0


class TrackedTable(NamedTuple):
    """A table's full load and the feed of all subsequent changes."""

    load: DataFrame
    feed: DataFrame


def version_at(feed: DataFrame, timestamp: datetime) -> int:
    """Return the highest version committed at or before ``timestamp``, or the load version if none."""
    max_version = _feed_as_of(feed, timestamp).selectExpr(f"max({VERSION})").first()[0]
    return LOAD_VERSION if max_version is None else max_version


def table_as_of(table: TrackedTable, key: str, version: int) -> DataFrame:
    """Return the table snapshot as of ``version``. Rows unchanged up to then are not shuffled."""
    feed = table.feed.filter(f"{VERSION} <= {int(version)}")
    keys = ChangedKeys([feed], key)
    return get_current_rows(keys.touched(table.load), feed, key).union(
        keys.untouched(table.load)
    )


def join_as_of(
    tables: Sequence[TrackedTable], key: str, timestamp: datetime
) -> DataFrame:
    """Return the join as of a timestamp, since versions are not comparable across tables."""
    snapshots = [
        get_current_rows(t.load, _feed_as_of(t.feed, timestamp), key, BY_TIME)
        for t in tables
    ]
    return join_sides(snapshots, key)


def get_net_changes(table: TrackedTable, key: str, since_version: int) -> DataFrame:
    """Return ``change``, ``before`` and ``after`` for each key with a net change since a version."""
    state = f"IF({IS_NOT_DELETE}, {struct_of(table.load.columns)}, NULL)"
    order = struct_of(BY_VERSION)
    before_order = f"IF({VERSION} > {int(since_version)}, NULL, {order})"
    keys = ChangedKeys([table.feed.filter(f"{VERSION} > {int(since_version)}")], key)
    pairs = (
        keys.touched(union_load_and_feed(*table))
        .groupBy(quote(key))
        .agg(
            F.expr(f"max_by({state}, {before_order}) AS before"),
            F.expr(f"max_by({state}, {order}) AS after"),
        )
    )
    change_type = "IF(before IS NULL, 'insert', IF(after IS NULL, 'delete', 'update'))"
    return filter_changed_pairs(pairs).selectExpr(
        quote(key), f"{change_type} AS change", "before", "after"
    )


def get_rollback_actions(feed: DataFrame, key: Key, version: int) -> DataFrame:
    """Return a rollback action per key changed after ``version``, based on its first such change.

    ``action`` is ``restore``, with the old row in ``restored``, ``remove`` for an inserted key,
    or ``unknown`` if the preimage is missing from the feed.
    """
    keys = [quote(name) for name in key_columns(key)]
    row = struct_of(strip_change_columns(feed).columns)
    rank = f"decode({CHANGE_TYPE}, '{PREIMAGE}', 0, '{DELETE}', 1, '{INSERT}', 2, 3)"
    first_changes = (
        feed.filter(f"{VERSION} > {int(version)}")
        .selectExpr(*keys, VERSION, f"{rank} AS rank", f"{row} AS row")
        .groupBy(*keys)
        .agg(F.expr(f"min_by(struct(rank, row), struct({VERSION}, rank)) AS first"))
    )
    return first_changes.selectExpr(
        *keys,
        "array('restore', 'restore', 'remove', 'unknown')[first.rank] AS action",
        "IF(first.rank < 2, first.row, NULL) AS restored",
    )


def build_row_history(
    table: TrackedTable, key: str, slice_rows: int | None = None
) -> DataFrame:
    """Build a table's SCD Type 2 history, with ``[valid_from, valid_to)`` version intervals.

    Loaded rows start at version 0, so the feed's versions must be positive. ``valid_to`` is null
    for a current row, and a delete leaves a gap.
    """

    def build_intervals(events: DataFrame, timeline: Timeline) -> DataFrame:
        # If a key has several rows in one version, only the last has a non-empty interval.
        return (
            timeline.scan(events, valid_to=next_value(VERSION))
            .filter(f"{IS_NOT_DELETE} AND valid_to IS DISTINCT FROM {VERSION}")
            .selectExpr(
                *map(quote, table.load.columns), f"{VERSION} AS valid_from", "valid_to"
            )
        )

    keys = ChangedKeys([table.feed], key)
    initial_df = keys.touched(table.load).selectExpr(
        "*", f"{LOAD_VERSION}L AS {VERSION}"
    )
    all_events = union_load_and_feed(initial_df, table.feed.drop(TIMESTAMP))
    unchanged_df = keys.untouched(table.load).selectExpr(
        "*", f"{LOAD_VERSION}L", "bigint(NULL)"
    )
    return apply_over_timelines(
        all_events, key, BY_VERSION, build_intervals, slice_rows
    ).union(unchanged_df)


def build_join_history(
    tables: Sequence[TrackedTable], key: str, slice_rows: int | None = None
) -> DataFrame:
    """Build the join's SCD Type 2 history, with validity intervals numbered per key.

    A key's history is split at each commit that changes it on any side. ``valid_from`` is inclusive
    and null before the first change; ``valid_to`` is exclusive and null after the last. All sides
    share one timeline, which avoids a range join between a key's intervals.
    """
    join_timeline = _JoinTimeline(tables, key)

    def build_intervals(events: DataFrame, timeline: Timeline) -> DataFrame:
        intervals = (
            timeline.scan(
                events, valid_to=next_value(TIMESTAMP), **join_timeline.earlier_states
            )
            .selectExpr("*", f"{join_timeline.joined_after} AS _row")
            .filter(f"_row IS NOT NULL AND (valid_to = {TIMESTAMP}) IS NOT TRUE")
            .selectExpr("*", "1 AS _one")
        )
        numbered_df = timeline.scan(intervals, _earlier=sum_before("_one"))
        return numbered_df.selectExpr(
            quote(key),
            "_earlier + 1 AS period_no",
            f"{TIMESTAMP} AS valid_from",
            "valid_to",
            "_row.*",
        )

    return apply_over_timelines(
        join_timeline.changes(), key, BY_TIME, build_intervals, slice_rows
    )


def get_daily_join_changes(tables: Sequence[TrackedTable], key: str) -> DataFrame:
    """Return the join's net changes between UTC end-of-day snapshots, by ``change_day``.

    Changes are first aggregated to one row per key and day, so even a hot key's window is
    bounded by the number of days in the feeds.
    """
    keys = ChangedKeys([table.feed for table in tables], key)
    join_timeline = _JoinTimeline(
        [TrackedTable(keys.touched(load), feed) for load, feed in tables], key
    )
    day = F.expr(f"{utc_day(TIMESTAMP)} AS change_day")
    order = struct_of(BY_TIME)
    latest_state_exprs = (
        f"max_by({s}, IF({s} IS NULL, NULL, {order})) AS {s}"
        for s in join_timeline.states
    )
    daily_states = (
        join_timeline.changes()
        .groupBy(quote(key), day)
        .agg(*map(F.expr, latest_state_exprs))
    )
    pairs = (
        Timeline(key, ["change_day"])
        .scan(daily_states, **join_timeline.earlier_states)
        .filter("change_day IS NOT NULL")
        .selectExpr(
            "*",
            f"{join_timeline.joined_before} AS before",
            f"{join_timeline.joined_after} AS after",
        )
    )
    changes = pairs_to_changes(filter_changed_pairs(pairs), keep=[key, "change_day"])
    return changes.selectExpr(quote(key), f"* EXCEPT ({quote(key)})")


def join_changes_as_of(
    feed: DataFrame, other: TrackedTable, key: str, slice_rows: int | None = None
) -> DataFrame:
    """Join each distinct change to the other table's row as of the change's commit timestamp.

    Changes to the other table at the same timestamp are included. Both inputs are unioned into one
    timeline, because a regular join would pair every change of a key with every state of that key.
    """
    lookup = _JoinTimeline(
        [TrackedTable(*map(ChangedKeys([feed], key).touched, other))], key
    )
    data_columns = [quote(name) for name in (key, *payload_columns(feed, key))]
    dedup_key = struct_of(["_turn", *BY_VERSION])

    def apply_as_of_join(events: DataFrame, timeline: Timeline) -> DataFrame:
        # Duplicate changes are adjacent on the timeline, so deduplicate by keeping the last one.
        keyed_events = events.selectExpr("*", f"{dedup_key} AS _identity")
        return (
            timeline.scan(
                keyed_events, _next=next_value("_identity"), **lookup.earlier_states
            )
            .selectExpr("*", f"{lookup.joined_before} AS _partner")
            .filter(
                "_turn = 2 AND _partner IS NOT NULL AND _next IS DISTINCT FROM _identity"
            )
            .selectExpr(*data_columns, "_partner.*", *FEED_COLUMNS)
        )

    # On equal timestamps, the other table's changes sort first.
    states = lookup.changes().selectExpr("*", "1 AS _turn")
    changes = drop_preimages(feed).selectExpr("*", "2 AS _turn")
    all_events = states.unionByName(changes, allowMissingColumns=True)
    return apply_over_timelines(
        all_events, key, [TIMESTAMP, "_turn", *BY_VERSION], apply_as_of_join, slice_rows
    )


def _feed_as_of(feed: DataFrame, timestamp: datetime) -> DataFrame:
    return feed.filter(F.col(TIMESTAMP) <= timestamp)


class _JoinTimeline:
    """A combined timeline of several tables, with one state column per table.

    A state is a struct of ``_live`` and the payload, or null for events from other tables.
    """

    def __init__(self, tables: Sequence[TrackedTable], key: str):
        resolve_output_columns([table.load for table in tables], key)
        self.tables = tables
        self.key = key
        self.states = {
            f"_state{i}": payload_columns(t.load, key) for i, t in enumerate(tables)
        }
        self.earlier_states = {
            f"{state}_before": last_non_null_before(state) for state in self.states
        }
        self.joined_before = self._joined("{0}_before")
        self.joined_after = self._joined("coalesce({0}, {0}_before)")

    def changes(self) -> DataFrame:
        """Return all loaded rows and changes with their commit timestamp (null for loaded rows)."""
        event_dfs = (
            union_load_and_feed(*table).selectExpr(
                quote(self.key),
                *FEED_COLUMNS,
                f"struct({IS_NOT_DELETE} AS _live, {quote_columns(payload)}) AS {state}",
            )
            for table, (state, payload) in zip(self.tables, self.states.items())
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
        )

    def _joined(self, template: str) -> str:
        """Build SQL for the joined payload struct, which is null unless every table has the key."""
        fields = (
            f"{template.format(state)}.{quote(name)} AS {quote(name)}"
            for state, payload in self.states.items()
            for name in payload
        )
        exists_in_all = " AND ".join(
            f"{template.format(state)}._live" for state in self.states
        )
        return f"IF({exists_in_all}, struct({', '.join(fields)}), NULL)"
