"""Roll back a source using the preimages in its change feed."""

from pyspark.sql import DataFrame

from freshjoin.functions.sql_text import quote, struct_of
from freshjoin.operators.changes import VERSION, filter_changed_pairs, pairs_to_changes
from freshjoin.operators.history import get_rollback_actions
from freshjoin.plans.source import Source
from freshjoin.sources.scratch import snapshot


def restore_source(
    source: Source, version: int, feed_df: DataFrame | None = None
) -> DataFrame:
    """Roll back to ``version``, committing the rollback as one new version that views can consume.

    ``feed_df`` holds the changes that produced the current rows and defaults to the source's feed.
    Returns the output of ``history.get_rollback_actions`` with a ``was_present`` flag for each key.
    """
    source.recover()
    table = source.table
    feed_df = source.feed.read() if feed_df is None else feed_df
    latest_version = feed_df.selectExpr(f"max({VERSION})").first()[0]
    scope = table.scope_of(feed_df.filter(f"{VERSION} > {int(version)}"))
    existing_df = table.thinned(table.read(scope), scope).selectExpr(
        *map(quote, table.key), f"{struct_of(table.schema.names)} AS before"
    )
    actions_df = snapshot(
        get_rollback_actions(feed_df, table.key, version).join(
            existing_df, table.key, "left"
        )
    )
    pairs_df = actions_df.filter("action != 'unknown'").selectExpr(
        "before", "restored AS after"
    )
    source.commit(
        pairs_to_changes(filter_changed_pairs(pairs_df)),
        "restore",
        after=latest_version,
    )
    return actions_df.selectExpr("*", "before IS NOT NULL AS was_present").drop(
        "before"
    )
