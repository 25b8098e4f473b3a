"""Tests for joining stored tables by key span."""

from functools import partial

import pytest

from freshjoin import JoinSpec, JoinView, Side
from freshjoin.plans.maintenance import get_range_health
from freshjoin.sources.synthetic import KeySpace
from tests.helpers import (
    assert_rows_equal,
    create_df,
    collect_rows,
    collect_stage_metrics,
)


def test_full_load_joins_in_parallel_without_shuffling_rows(spark, root, namespace):
    initial_dfs = {
        f"table{side}": KeySpace(size=20_000).table(spark, side) for side in (1, 2)
    }
    spec = JoinSpec.inner(list(initial_dfs))
    create_view = partial(
        JoinView.create, root, namespace, spec, initial_dfs, ranges=4, presorted=True
    )
    stages = collect_stage_metrics(spark, create_view)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2_000
    join_stage = max(
        (s for s in stages if s.outputRecords()), key=lambda stage: stage.stageId()
    )
    assert join_stage.numTasks() >= min(4, spark.sparkContext.defaultParallelism)

    view = JoinView.open(root)
    assert collect_rows(view.read()) == collect_rows(view.recompute())
    assert get_range_health(view.table).filter("files > 1").isEmpty()


@pytest.mark.parametrize(
    ("kind", "bound"),
    [
        ("bigint", "SPANS_PER_JOB"),
        ("string", "SPANS_PER_JOB"),
        ("bigint", "MAX_SPAN_BYTES"),
    ],
    ids=["several jobs", "hashed keys", "shuffled instead"],
)
def test_join_preserves_keys_across_layouts(
    spark, root, namespace, monkeypatch, kind, bound
):
    for name in ("SPAN_BYTES", bound):
        monkeypatch.setattr(f"freshjoin.plans.full_join.{name}", 1)
    outliers = [-(2**63), -(10**12), 10**12, 2**63 - 1]
    cast_key = str if kind == "string" else int
    left_keys = [*range(-300, 300), *outliers]
    right_keys = [*range(-450, 900, 3), *outliers]
    initial_dfs = {
        "left": create_df(
            spark, f"id {kind}, a int", [(cast_key(n), 1) for n in left_keys]
        ),
        "right": create_df(
            spark, f"id {kind}, b int", [(cast_key(n), 2) for n in right_keys]
        ),
    }
    spec = JoinSpec([Side("left"), Side("right", optional=True)])
    view = JoinView.create(root, namespace, spec, initial_dfs, ranges=12)
    assert_rows_equal(
        view.read(),
        [(cast_key(n), 1, 2 if n in right_keys else None) for n in left_keys],
    )
