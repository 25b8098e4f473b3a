"""Choose between an incremental refresh and a full rebuild based on estimated bytes processed."""

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from freshjoin.functions.sql_text import quote
from freshjoin.plans.view import JoinView
from freshjoin.sources.report import create_report_df
from freshjoin.sources.scratch import staged
from freshjoin.sources.table import compute_key_scopes

# Per-byte cost weights, relative to a read. MERGE covers sampling, shuffling and sorting stored rows
# when a merge is too large to broadcast. CHANGE covers deduplicating to the latest change, joining
# and partitioning by range. Both are calibrated against timed refreshes of 4 million rows.
READ = 1
SHUFFLE = 2
WRITE = 3
MERGE = 5
CHANGE = 13

DECISION_COLUMNS = (
    "strategy string, refresh_cost bigint, rebuild_cost bigint, seconds double, "
    "bytes_rewritten bigint, view_bytes bigint, view_rows bigint"
)


@dataclass(frozen=True)
class CostEstimate:
    """Estimated costs of refreshing and rebuilding a view, in weighted bytes.

    Updating the replicas of upstream tables costs the same either way and is excluded.
    """

    refresh: int
    rebuild: int


def estimate_costs(view: JoinView) -> CostEstimate:
    """Estimate refresh and rebuild costs from the pending keys and the file sizes of their ranges.

    A refresh rewrites the affected ranges and adds overhead for every changed row, so it costs
    more than a rebuild when the backlog changes a large fraction of the keys.
    """
    key = quote(view.spec.join_col)
    pending_key_dfs = (
        _read_recent_changes(view, side).select(key) for side in view.spec.names
    )
    tables = [view.table, *(source.table for source in view.sources.values())]
    with staged(reduce(DataFrame.union, pending_key_dfs).distinct()) as keys:
        scopes = compute_key_scopes(keys, tables)
        num_keys = keys.count()
    changed_fraction = num_keys / max(
        num_keys, view.source(view.spec.names[0]).history.rows, 1
    )
    affected_bytes = [
        table.files.size(scope.ranges) for table, scope in zip(tables, scopes)
    ]
    view_bytes, *source_bytes = (table.files.size() for table in tables)
    rewrite_cost = (
        sum(affected_bytes) * (READ if scopes[0].small else READ + MERGE)
        + affected_bytes[0] * WRITE
    )
    return CostEstimate(
        refresh=rewrite_cost + round(changed_fraction * view_bytes * CHANGE),
        rebuild=sum(source_bytes) * (READ + SHUFFLE) + view_bytes * WRITE,
    )


def refresh_or_rebuild(view: JoinView) -> DataFrame:
    """Update the view using the cheaper strategy and return a one-row report of the choice and cost."""
    costs = estimate_costs(view)
    start_time = time.perf_counter()
    if costs.refresh <= costs.rebuild:
        merge_sizes: list[int] = []
        view.refresh_all(
            on_merged=lambda merge: merge_sizes.append(
                view.table.files.size(merge.ranges)
            )
        )
        strategy = "refresh"
        bytes_rewritten = sum(merge_sizes)
    else:
        view.rebuild()
        strategy = "rebuild"
        bytes_rewritten = view.table.files.size()
    decision = {
        "strategy": strategy,
        "refresh_cost": costs.refresh,
        "rebuild_cost": costs.rebuild,
        "seconds": time.perf_counter() - start_time,
        "bytes_rewritten": bytes_rewritten,
        "view_bytes": view.table.files.size(),
        "view_rows": view.read().count(),
    }
    return create_report_df(view.spark, [decision], DECISION_COLUMNS)


def _read_recent_changes(view: JoinView, side: str) -> DataFrame:
    """Approximate pending changes by reading feed files written since the side's last refresh began."""
    feed = view.source(side).feed.read()
    last_started = view.progress(side).last_started
    if last_started is None:
        return feed
    cutoff = f"timestamp_millis({int(last_started * 1000)})"
    return feed.filter(f"_metadata.file_modification_time >= {cutoff}")
