"""Daily job that refreshes a view from its upstream change feeds, one UTC day at a time."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import ConfigurationError
from freshjoin.functions.periods import utc_day
from freshjoin.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    TIMESTAMP,
)
from freshjoin.plans.view import JoinView
from freshjoin.sources.journal import Entry
from freshjoin.sources.report import create_report_df

DAY_COLUMNS = (
    "change_day date, inserted bigint, updated bigint, deleted bigint, view_rows bigint, "
    "bytes_rewritten bigint, bytes_total bigint, rewritten_share double"
)


def refresh_by_day(view: JoinView, day: date | None = None) -> DataFrame:
    """Refresh the view for one day, or for all pending days in order, and return daily metrics.

    Each side tracks its merged row count per day. Completed days are skipped, and days with
    late-arriving rows are reprocessed. The reported counts come from the view's own change feed,
    which this job enables.

    Changes are merged into the view one day at a time. Writes to the source replicas are batched
    across days and flushed before the job ends.
    """
    if not all(source.is_copy for source in view.sources.values()):
        raise ConfigurationError(
            "only a view of exported feeds can be refreshed day by day"
        )
    view.enable_capture()
    feeds = {
        side: _filter_by_commit_date(source.feed.read(), day)
        for side, source in view.sources.items()
    }
    pending = {
        side: _find_pending_days(view, side, feed_df) for side, feed_df in feeds.items()
    }
    view_row_count = view.read().count()
    daily_metrics = []
    days = sorted(set().union(*pending.values()))
    for change_day in days:
        sides = [side for side in feeds if change_day in pending[side]]
        batches = {
            side: _filter_by_commit_date(feeds[side], change_day) for side in sides
        }
        metrics = _merge_day(view, batches, defer=len(days) > 1)
        view_row_count += metrics["inserted"] - metrics["deleted"]
        daily_metrics.append(
            {
                "change_day": change_day.isoformat(),
                "view_rows": view_row_count,
                **metrics,
            }
        )
        for side in sides:
            view.progress(side).days.append(
                {"day": change_day.isoformat(), "rows": pending[side][change_day]}
            )
    run_concurrently(view.spark, [source.recover for source in view.sources.values()])
    return create_report_df(view.spark, daily_metrics, DAY_COLUMNS)


def _find_pending_days(
    view: JoinView, side: str, feed_df: DataFrame
) -> dict[date, int]:
    """Return row counts for days that are new or whose count has changed since they were merged."""
    daily_counts_df = feed_df.groupBy(F.expr(f"{utc_day(TIMESTAMP)} AS day")).agg(
        F.expr("count(*) AS rows")
    )
    merged_days_df = view.progress(side).days.read("day date, rows bigint")
    return dict(
        daily_counts_df.join(merged_days_df, ["day", "rows"], "left_anti").collect()
    )


def _merge_day(view: JoinView, batches: Mapping[str, DataFrame], defer: bool) -> Entry:
    result = view.apply(batches, defer)
    counts = {}
    if result.ranges:
        published_df = view.feed.read_publication(view.feed.last_version())
        counts = dict(published_df.groupBy(CHANGE_TYPE).count().collect())
    rewritten_bytes = view.table.files.size(result.ranges)
    total_bytes = view.table.files.size()
    return {
        "inserted": counts.get(INSERT, 0),
        "updated": counts.get(POSTIMAGE, 0),
        "deleted": counts.get(DELETE, 0),
        "bytes_rewritten": rewritten_bytes,
        "bytes_total": total_bytes,
        "rewritten_share": rewritten_bytes / total_bytes if total_bytes else 0.0,
    }


def _filter_by_commit_date(feed_df: DataFrame, day: date | None) -> DataFrame:
    if day is None:
        return feed_df
    day_start = datetime.combine(day, time(), UTC)
    commit_ts = F.col(TIMESTAMP)
    return feed_df.filter(
        (commit_ts >= day_start) & (commit_ts < day_start + timedelta(days=1))
    )
