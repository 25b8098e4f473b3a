"""``USING``-style joins of keyed tables: a single join key column, then each side's columns."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from freshjoin.errors import SchemaMismatchError
from freshjoin.functions.sql_text import quote
from freshjoin.operators.changed_keys import ChangedKeys
from freshjoin.operators.changes import drop_preimages, strip_change_columns
from freshjoin.operators.skew import find_hot_keys, join_many_to_one


def resolve_output_columns(sides: Sequence[DataFrame], key: str) -> list[str]:
    """Return the join's columns. Raise on a missing or mismatched key, or duplicate payload names."""
    if not all(key in side.columns for side in sides):
        raise SchemaMismatchError(f"every side needs the join column {key!r}")
    if (
        len(key_types := {side.schema[key].dataType.simpleString() for side in sides})
        > 1
    ):
        raise SchemaMismatchError(
            f"the join column {key!r} has several types: {sorted(key_types)}"
        )
    payload = [name for side in sides for name in side.columns if name != key]
    name_counts = Counter(name.lower() for name in payload)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaMismatchError(f"more than one side has the columns {duplicates}")
    return [key, *payload]


def join_sides(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner join full tables that each have one row per key."""
    resolve_output_columns(sides, key)
    return reduce(lambda left, right: left.join(right, key), sides)


def join_changes(
    feed: DataFrame,
    other: DataFrame,
    key: str,
    *,
    feed_first: bool,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join each change, excluding preimages, to the matching row on the other side.

    The feed may be a stream. ``feed_first`` is true if it is the left side of the view, and ``hot``
    lists its hot keys, as returned by ``skew.find_hot_keys``.
    """
    changes = strip_change_columns(drop_preimages(feed))
    columns = resolve_output_columns(
        [changes, other] if feed_first else [other, changes], key
    )
    return join_many_to_one(changes, other, key, hot).selectExpr(*map(quote, columns))


def join_change_batch(
    batch: DataFrame, other: DataFrame, key: str, *, feed_first: bool
) -> DataFrame:
    """Run ``join_changes`` on a static batch, pre-filtering the other side to the batch's keys."""
    matching_df = ChangedKeys([batch], key).touched(other)
    return join_changes(
        batch, matching_df, key, feed_first=feed_first, hot=find_hot_keys(batch, key)
    )
