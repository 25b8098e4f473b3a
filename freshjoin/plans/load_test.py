"""End-to-end load test that validates a deployment with synthetic data at any scale."""

import time
from collections.abc import Sequence
from typing import NamedTuple

from freshjoin.plans.spec import JoinSpec
from freshjoin.plans.view import JoinView
from freshjoin.sources.folder import Folder
from freshjoin.sources.synthetic import DEFAULT_RATIO, DEFAULT_SIZE, KeySpace


class Step(NamedTuple):
    """A synthetic batch, defined by its target side, batch number and key space offset."""

    side: int
    batch: int
    offset: int


# Each batch is applied to side 1 first, so its new keys stay unmatched until side 2 receives them.
DEFAULT_STEPS = (Step(1, 2, -1), Step(2, 2, -1), Step(1, 3, 0), Step(2, 3, 0))


class TaskMetrics(NamedTuple):
    """Metrics for one load test task. ``bytes_written`` counts table data and excludes change feeds."""

    name: str
    seconds: float
    bytes_written: int


class LoadTestResult(NamedTuple):
    """The view produced by a load test and its task metrics in execution order."""

    view: JoinView
    tasks: list[TaskMetrics]


def run_load_test(
    root: Folder,
    namespace: str,
    num_rows: int = DEFAULT_SIZE,
    ratio: int = DEFAULT_RATIO,
    steps: Sequence[tuple[int, int, int]] = DEFAULT_STEPS,
    join_col: str = "id",
) -> LoadTestResult:
    """Load two sides of ``num_rows`` rows, then upsert and refresh for each (side, batch, offset)."""
    spark = root.spark
    key_space = KeySpace(num_rows, ratio, join_col)
    tasks: list[TaskMetrics] = []
    start_time = time.perf_counter()

    def record_metrics(task_name: str, bytes_written: int) -> None:
        seconds = time.perf_counter() - start_time - sum(task.seconds for task in tasks)
        tasks.append(TaskMetrics(task_name, seconds, bytes_written))

    extracts = {f"table{side}": key_space.table(spark, side) for side in (1, 2)}
    spec = JoinSpec.inner(list(extracts), join_col)
    view = JoinView.create(root, namespace, spec, extracts, presorted=True)
    tables = [view.table, *(source.table for source in view.sources.values())]
    record_metrics("full load", sum(table.files.size() for table in tables))

    for side, batch, offset in steps:
        table_name = f"table{side}"
        source = view.source(table_name)
        upsert_result = source.upsert(
            key_space.change_batch(spark, side, batch, offset)
        )
        record_metrics(
            f"upsert batch {batch} into {table_name}",
            source.table.files.size(upsert_result.ranges),
        )
        refresh_results = view.refresh(table_name)
        record_metrics(
            f"refresh from {table_name}",
            sum(view.table.files.size(r.ranges) for r in refresh_results),
        )
    return LoadTestResult(view, tasks)
