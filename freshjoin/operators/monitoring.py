"""Exact metrics on the volume and key distribution of change feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.periods import floor_to, utc_day
from freshjoin.functions.sql_text import quote
from freshjoin.operators.changes import (
    CHANGE_TYPE,
    SIDE,
    TIMESTAMP,
    VERSION,
    drop_preimages,
    union_feeds,
)
from freshjoin.operators.history import TrackedTable


def measure_backlog(pending: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the count and age of changes that a view has not consumed."""
    return drop_preimages(pending).selectExpr(
        f"count(DISTINCT {quote(key)}, {VERSION}, {CHANGE_TYPE}) AS pending_changes",
        f"count(DISTINCT {VERSION}) AS pending_versions",
        f"count(DISTINCT {quote(key)}) AS pending_keys",
        f"min({VERSION}) AS first_version",
        f"min({TIMESTAMP}) AS oldest_commit",
        f"max({TIMESTAMP}) AS newest_commit",
    )


def summarize_changed_ranges(table: TrackedTable, key: str, width: int) -> DataFrame:
    """Count changed keys and loaded rows per UTC day and key range of size ``width``.

    Their ratio is the write amplification of that layout: rows a merge rewrites per changed key.
    """
    range_start = F.expr(f"{floor_to(quote(key), width)} AS range_start")
    changed_counts = (
        drop_preimages(table.feed)
        .groupBy(F.expr(f"{utc_day(TIMESTAMP)} AS change_day"), range_start)
        .agg(F.expr(f"count(DISTINCT {quote(key)}) AS changed_ids"))
    )
    loaded_counts = table.load.groupBy(range_start).agg(
        F.expr("count(*) AS loaded_rows")
    )
    return changed_counts.join(loaded_counts, "range_start", "left").selectExpr(
        "change_day",
        "range_start",
        "changed_ids",
        "zeroifnull(loaded_rows) AS loaded_rows",
    )


def get_most_changed_keys(feeds: Sequence[DataFrame], key: str, top: int) -> DataFrame:
    """Return the ``top`` keys by distinct changes, with ``changes<n>`` per feed and their ``share``."""
    sides = range(1, len(feeds) + 1)
    counts = [F.expr(f"count_if({SIDE} = {side}) AS changes{side}") for side in sides]
    key_rollup = (
        drop_preimages(union_feeds(feeds, key))
        .drop(TIMESTAMP)
        .distinct()
        .rollup(quote(key))
    )
    # Sort the rollup's grand total first, so one pass returns both the total and the top keys.
    top_keys = (
        key_rollup.agg(
            *counts,
            F.expr("count(*) AS _changes"),
            F.expr("grouping_id() AS _is_total"),
        )
        .orderBy(F.desc("_is_total"), F.desc("_changes"), quote(key))
        .limit(top + 1)
    )
    sorted_rows_expr = (
        "sort_array(collect_list(struct(-_is_total, -_changes, *))) AS _leaders"
    )
    return (
        top_keys.selectExpr(sorted_rows_expr)
        .selectExpr(
            "posexplode(_leaders) AS (pos, _row)", "get(_leaders, 0)._changes AS _all"
        )
        .filter("pos > 0")
        .selectExpr(
            "pos",
            f"_row.{quote(key)}",
            *(f"_row.changes{side}" for side in sides),
            "_row._changes / _all AS share",
        )
    )
