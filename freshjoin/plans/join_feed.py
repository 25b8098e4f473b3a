"""A join's own change feed, from which further copies and views can be kept current."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshjoin.functions.periods import end_of_utc_day, utc_day
from freshjoin.operators.changes import (
    TIMESTAMP,
    VERSION,
    changes_between,
    current_rows,
    drop_preimages,
    live_rows,
    stack_sides,
    strip_change_columns,
)
from freshjoin.operators.history import Tracked, daily_join_changes
from freshjoin.operators.joins import join_sides
from freshjoin.sources.feed import PublishedFeed
from freshjoin.sources.folder import Folder
from freshjoin.sources.history import FIRST_CHANGE_VERSION
from freshjoin.sources.journal import Journal
from freshjoin.sources.table import NOTHING_MERGED, KeyedTable, Merge, Scope

VERSIONS_PER_DAY = 1_000_000


class ViewCapture:
    """Publishes how each merge changes a stored view, as one version, and then merges that.

    Only rows that really differ are published or rewritten. A version that a stopped job
    published but did not merge is merged before the next one is worked out.
    """

    def __init__(self, table: KeyedTable):
        self.table = table
        self.feed = PublishedFeed(table.load_folder / "feed", table.schema)
        self._merged = Journal(table.load_folder / "merged")

    def replace(self, scope: Scope, rows: DataFrame) -> Merge:
        """Do what ``KeyedTable.replace`` does, by way of the feed."""
        self.recover()
        stored = self.table.matching(self.table.read(scope), scope)
        version = self._next_version()
        changes = changes_between(stored, rows, self.table.key)
        self.feed.publish(
            changes.selectExpr("*", f"{version}L AS {VERSION}"), [version]
        )
        return self.recover()

    def recover(self) -> Merge:
        """Merge the version that is published but not merged, if there is one."""
        version = self._next_version()
        if not self.feed.has(version):
            return NOTHING_MERGED
        changes = self.feed.read_publication(version)
        merge = self.table.replace(
            self.table.locate(changes), live_rows(drop_preimages(changes))
        )
        self._merged.append({"version": version, **dataclasses.asdict(merge)})
        return merge

    def _next_version(self) -> int:
        return FIRST_CHANGE_VERSION + self._merged.count()


def publish_daily_changes(
    tables: Sequence[Tracked], key: str, folder: Folder
) -> PublishedFeed:
    """Publish how a join that is not stored changed from one UTC day to the next.

    A day's version is its number since 1970 times ``VERSIONS_PER_DAY``, and it commits at the
    day's last microsecond. A later run appends the new days. If late rows have changed published
    ones, it first appends one more version of the last published day that makes up for that.
    """
    day = f"CAST(unix_date(change_day) AS BIGINT) * {VERSIONS_PER_DAY}"
    changes = daily_join_changes(tables, key).selectExpr("*", f"{day} AS {VERSION}")
    feed = PublishedFeed(folder, strip_change_columns(changes).schema)
    commits = stack_sides([table.feed for table in tables], key)
    last_day = commits.selectExpr(f"max({utc_day(TIMESTAMP)}) AS change_day")
    newest = last_day.selectExpr(day).first()[0]
    if newest is None:
        return feed
    if (published := feed.last_version()) is not None:
        loaded = join_sides([table.load for table in tables], key)
        told, true = (
            current_rows(loaded, rows.drop("change_day"), key)
            for rows in (feed.read(), changes.filter(f"{VERSION} <= {published}"))
        )
        corrections = changes_between(told, true, key).selectExpr(
            "*",
            f"date_from_unix_date({published // VERSIONS_PER_DAY}) AS change_day",
            f"{published + 1}L AS {VERSION}",
        )
        changes = changes.filter(f"{VERSION} > {published}").unionByName(corrections)
        newest = max(newest, published + 1)
    micros = f"unix_micros({end_of_utc_day('change_day')}) + pmod({VERSION}, {VERSIONS_PER_DAY})"
    feed.append(
        changes.selectExpr("*", f"timestamp_micros({micros}) AS {TIMESTAMP}"), newest
    )
    return feed
