"""Change feeds as DataFrames: reducing them, applying them and deriving them.

A feed has a table's columns plus ``_change_type``, ``_commit_version`` and
``_commit_timestamp``. An insert carries the new row, a delete the old one, and an update both.
Rows that agree in key, version and type are copies of each other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.compare import same_value
from freshjoin.functions.sql_text import (
    Key,
    any_null,
    column_list,
    key_columns,
    quote,
    struct_of,
)

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, VERSION, TIMESTAMP)
SIDE = "side"

DELETE = "delete"
INSERT = "insert"
POSTIMAGE = "update_postimage"
PREIMAGE = "update_preimage"
CHANGE_TYPES = (DELETE, INSERT, POSTIMAGE, PREIMAGE)

# Within a version the type decides, so a key that is deleted and inserted again stays.
BY_VERSION = (VERSION, CHANGE_TYPE)
BY_TIME = (TIMESTAMP, VERSION, CHANGE_TYPE)

IS_LIVE = f"{CHANGE_TYPE} IS DISTINCT FROM '{DELETE}'"


def payload_columns(rows: DataFrame, key: Key) -> list[str]:
    """The columns that are neither key nor feed columns."""
    return [
        name for name in rows.columns if name not in (*key_columns(key), *FEED_COLUMNS)
    ]


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Remove the old image of each update. Every other type passes, deletes included."""
    return feed.filter(f"{CHANGE_TYPE} != '{PREIMAGE}'")


def strip_change_columns(feed: DataFrame) -> DataFrame:
    """Remove the three feed columns, so that the rows fit the table again."""
    return feed.drop(*FEED_COLUMNS)


def stack_sides(feeds: Sequence[DataFrame], key: str) -> DataFrame:
    """The key and feed columns of several feeds, with a ``side`` that counts them from 1."""
    tagged = (
        feed.selectExpr(f"{side} AS {SIDE}", quote(key), *FEED_COLUMNS)
        for side, feed in enumerate(feeds, start=1)
    )
    return reduce(DataFrame.union, tagged)


def live_rows(changes: DataFrame) -> DataFrame:
    """The table rows that one change per key leaves: all but the deletes."""
    kept = changes.filter(IS_LIVE) if CHANGE_TYPE in changes.columns else changes
    return strip_change_columns(kept)


def latest_per_key(rows: DataFrame, key: Key, order: Sequence[str]) -> DataFrame:
    """Each key's row that is greatest in ``order``, where null is lowest and NaN highest.

    This is an aggregate and not a window, so a hot key shrinks to one row per task before the
    shuffle.
    """
    key = key_columns(key)
    rest = [name for name in rows.columns if name not in key]
    winner = F.expr(f"max_by({struct_of(rest)}, {struct_of(order)}) AS _latest")
    restored = [
        quote(name) if name in key else f"_latest.{quote(name)}"
        for name in rows.columns
    ]
    return rows.groupBy(*map(quote, key)).agg(winner).selectExpr(*restored)


def latest_changes(
    feed: DataFrame, key: Key, order: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Reduce a backlog to the one change per key that decides its state, even a delete."""
    return latest_per_key(drop_preimages(feed), key, order)


def with_load(load: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed preceded by the loaded rows, whose null feed columns sort before any change."""
    return load.unionByName(drop_preimages(feed), allowMissingColumns=True)


def last_states(
    load: DataFrame, feed: DataFrame, key: Key, order: Sequence[str] = BY_VERSION
) -> DataFrame:
    """Each key's latest change, or its loaded row if it has none.

    The result leaves its one shuffle partitioned by the key, so a join on it needs no other.
    """
    return latest_per_key(with_load(load, feed), key, order)


def current_rows(
    load: DataFrame, feed: DataFrame, key: Key, order: Sequence[str] = BY_VERSION
) -> DataFrame:
    """The table that a load becomes once the whole feed is applied to it."""
    return live_rows(last_states(load, feed, key, order))


def compact_feed(feed: DataFrame, key: Key, through_version: int) -> DataFrame:
    """Keep one change per key up to a version, and every distinct row after it.

    A new consumer that reads the result ends in the same state as one that reads the feed.
    """
    recent = f"{VERSION} > {int(through_version)}"
    marked = feed.filter(f"{recent} OR {CHANGE_TYPE} != '{PREIMAGE}'").selectExpr(
        "*", f"IF({recent}, {struct_of(BY_VERSION)}, NULL) AS _kept_apart"
    )
    compacted = latest_per_key(marked, [*key_columns(key), "_kept_apart"], BY_VERSION)
    return compacted.drop("_kept_apart")


def capture_changes(stored: DataFrame, upserts: DataFrame, key: Key) -> DataFrame:
    """The change rows that upserting into ``stored`` causes.

    ``upserts`` has the table's columns and ``_commit_version``, with at most one row per key and
    version. A matched key gives both images even if they are equal.
    """
    return pairs_to_changes(
        pair_with_replaced(stored, upserts, key, [VERSION]), keep=[VERSION]
    )


def pair_with_replaced(
    stored: DataFrame, upserts: DataFrame, key: Key, order: Sequence[str]
) -> DataFrame:
    """Each upsert's ``order`` columns, its row as ``after``, and the one it replaces as ``before``.

    A key's window holds one row per upsert in this call, however many raw rows it had.
    """
    keys = column_list(key_columns(key))
    steps = column_list(order)
    image = [f"struct({keys}) AS _key", f"{struct_of(stored.columns)} AS after"]
    states = upserts.selectExpr(*image, *map(quote, order)).unionByName(
        stored.selectExpr(*image), allowMissingColumns=True
    )
    earlier = f"lag(after) OVER (PARTITION BY _key ORDER BY {steps}) AS before"
    return states.selectExpr(earlier, "after", *map(quote, order)).filter(
        f"NOT {any_null(order)}"
    )


def pair_rows(old: DataFrame, new: DataFrame, key: Key) -> DataFrame:
    """Per key, the whole row ``before`` and ``after``; null where that table lacks the key."""
    key = key_columns(key)
    keys = [quote(name) for name in key]
    row = struct_of(old.columns)
    return old.selectExpr(*keys, f"{row} AS before").join(
        new.selectExpr(*keys, f"{row} AS after"), key, "full"
    )


def differing(pairs: DataFrame) -> DataFrame:
    """The pairs whose ``before`` and ``after`` differ. Nulls are equal and text is exact."""
    return pairs.filter(
        "NOT " + same_value("before", "after", pairs.schema["after"].dataType)
    )


def pairs_to_changes(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Spell out ``before`` and ``after`` rows as inserts, deletes and both update images."""
    images = f"""stack(2,
        before, IF(after IS NULL, '{DELETE}', '{PREIMAGE}'),
        after, IF(before IS NULL, '{INSERT}', '{POSTIMAGE}')) AS (_image, {CHANGE_TYPE})"""
    kept = [quote(name) for name in keep]
    return (
        pairs.selectExpr(images, *kept)
        .filter("_image IS NOT NULL")
        .selectExpr("_image.*", CHANGE_TYPE, *kept)
    )


def changes_between(old: DataFrame, new: DataFrame, key: Key) -> DataFrame:
    """The fewest change rows that turn one keyed table into another."""
    return pairs_to_changes(differing(pair_rows(old, new, key)))
