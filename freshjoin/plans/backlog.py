"""Process a large backlog in bounded rounds that never split a version."""

import math
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.concurrency import run_concurrently
from freshjoin.functions.sql_text import quote
from freshjoin.operators.changes import BY_VERSION, VERSION
from freshjoin.operators.ordering import with_running_total
from freshjoin.plans.view import JoinView
from freshjoin.sources.journal import Entry
from freshjoin.sources.scratch import checkpoint_rows, staged
from freshjoin.streaming.drain import drain

ROUND_COLUMNS = (
    "round_no int, first_version bigint, last_version bigint, n_changes bigint, n_ids bigint, "
    "view_rows bigint"
)


def catch_up(
    view: JoinView,
    side: str,
    *,
    max_changes: int | None = None,
    share: float = 1.0,
    on_round: Callable[[Entry], object] | None = None,
) -> DataFrame:
    """Merge a side's pending changes into the view by version; return one row per round so far.

    A change is pending if it arrived since the side's last refresh or catch-up, regardless of its
    version. Each round processes as many whole versions as fit its row limit, and at least one. The
    limit is ``max_changes`` distinct feed rows or, if unset, the fraction ``share`` of pending rows.
    Each round is logged once merged, so an interrupted catch-up resumes after the last logged round.
    """
    source = view.source(side)
    progress = view.progress(side)
    start_time = time.time()
    keys = [quote(name) for name in source.table.key]

    def process_backlog(backlog: DataFrame, batch_id: int) -> None:
        distinct_changes = backlog.select(*keys, *BY_VERSION).distinct()
        version_counts = distinct_changes.groupBy(VERSION).agg(
            F.expr("count(*) AS size")
        )
        versions = checkpoint_rows(
            with_running_total(version_counts, VERSION, "size", "through")
        )
        row_limit = max_changes
        if row_limit is None:
            row_limit = math.ceil(
                share * versions.selectExpr("zeroifnull(sum(size))").first()[0]
            )

        # The stream replays an interrupted batch with the same rows, so completed rounds stay valid.
        last_round = progress.rounds.last() or {}
        merged_version = (
            last_round["last_version"]
            if last_round.get("batch_no") == batch_id
            else None
        )
        view_rows = view.read().count()
        while plan := _plan_next_round(versions, merged_version, row_limit):
            merged_version = plan["last_version"]
            changes = backlog.filter(
                f"{VERSION} BETWEEN {plan['first_version']} AND {merged_version}"
            )
            count_keys = changes.select(*keys).distinct().count
            merge, num_keys = run_concurrently(
                view.spark, [partial(view.apply, {side: changes}), count_keys]
            )
            view_rows += merge.rows_written - merge.rows_removed
            metrics = {
                "round_no": progress.rounds.count() + 1,
                "n_ids": num_keys,
                "view_rows": view_rows,
            }
            entry = progress.rounds.append({"batch_no": batch_id, **plan, **metrics})
            if on_round:
                on_round(entry)

    def stage_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage in version order so that each round reads only its own version range.
        with staged(
            batch.repartitionByRange(VERSION, *keys).sortWithinPartitions(VERSION)
        ) as staged_df:
            process_backlog(staged_df, batch_id)

    if not source.is_copy or source.feed.has_started():
        stream = source.feed.stream(progress.starting_version(None))
        if drain(stream, progress.checkpoint, stage_and_process_batch):
            progress.runs.append({"started": start_time})
    return progress.rounds.read(ROUND_COLUMNS)


def _plan_next_round(
    versions: DataFrame, merged_version: int | None, row_limit: int
) -> Entry | None:
    """Find the next version range within the row limit, without collecting versions to the driver."""
    pending = (
        versions
        if merged_version is None
        else versions.filter(f"{VERSION} > {merged_version}")
    )
    first_pending = pending.selectExpr(
        f"min(struct({VERSION}, through - size))"
    ).first()[0]
    if first_pending is None:
        return None
    first_version, start_offset = first_pending
    round_versions = pending.filter(
        f"through <= {start_offset + row_limit} OR {VERSION} = {first_version}"
    )
    last_version, end_offset = round_versions.selectExpr(
        f"max({VERSION})", "max(through)"
    ).first()
    return {
        "first_version": first_version,
        "last_version": last_version,
        "n_changes": end_offset - start_offset,
    }
