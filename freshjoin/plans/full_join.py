"""Full recompute of a join over stored tables, used for full loads and rebuilds.

The tables are already clustered on the join key, so the key space is split into spans. One task
per span reads the matching ranges from every side, joins them and writes the result without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from freshjoin.plans.incremental import get_known_hot_keys
from freshjoin.plans.spec import JoinSpec
from freshjoin.session import session_setting
from freshjoin.sources.layout import RANGE_BYTES, WriteDistribution, Extract
from freshjoin.sources.ranges import RANGE_COLUMN
from freshjoin.sources.table import KeyedTable

SPAN_BYTES = 32 << 20
SPANS_PER_JOB = 64
# If any of these limits is exceeded, shuffling all sides once is the better plan.
MAX_SPAN_BYTES = 2 * RANGE_BYTES
MAX_SPANS = 4096
MAX_READS_PER_BYTE = 4

# Prevent Spark from running all of a job's spans in one task and shuffling those it estimates to be large.
ONE_TASK_PER_SPAN = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
}


class Span(NamedTuple):
    """An inclusive interval of key positions and the ranges that overlap it on each side."""

    low: int
    high: int
    ranges: Mapping[str, Sequence[int]]


def full_join(spec: JoinSpec, tables: Mapping[str, KeyedTable]) -> Extract:
    """Build the join in its finest-grained side's layout. Write it within ``one_task_per_span``."""
    grain_table = tables[spec.grain.name]
    key = [spec.view_key]
    layout = grain_table.layout.without_bands()
    if not spec.grain.multiplies and (spans := _plan_spans(tables, spec.grain.name)):
        spans_per_job = max(
            SPANS_PER_JOB, grain_table.spark.sparkContext.defaultParallelism
        )
        job_dfs = (
            reduce(
                DataFrame.union, (_join_span(spec, tables, span) for span in span_batch)
            )
            for span_batch in batched(spans, spans_per_job)
        )
        return Extract(
            next(job_dfs),
            key,
            layout,
            arrangement=WriteDistribution.KEEP,
            further=job_dfs,
        )
    inputs = {name: table.read() for name, table in tables.items()}
    if spec.grain.multiplies:
        joined_df = spec.build(inputs, get_known_hot_keys(grain_table))
        return Extract(
            joined_df, key, grain_table.layout, arrangement=WriteDistribution.GATHER
        )
    joined_df = spec.build_by_range(inputs, layout.range_of([spec.join_col]))
    return Extract(joined_df, key, layout, arrangement=WriteDistribution.KEEP)


@contextmanager
def one_task_per_span(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to run each span of the join as a single task."""
    with ExitStack() as stack:
        for name, value in ONE_TASK_PER_SPAN.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


def _plan_spans(tables: Mapping[str, KeyedTable], grain_side: str) -> list[Span]:
    """Split the key space at ``grain_side``'s range boundaries; return no spans if a limit is exceeded."""
    sizes = {name: table.files.sizes() for name, table in tables.items()}
    total_bytes = sum(sum(range_sizes.values()) for range_sizes in sizes.values())
    layout = tables[grain_side].layout
    parallelism = tables[grain_side].spark.sparkContext.defaultParallelism
    ordered_range_ids = [
        range_id for range_id in sizes[grain_side] if range_id < layout.slots
    ]
    step = max(1, len(ordered_range_ids) // max(parallelism, total_bytes // SPAN_BYTES))
    boundaries = [
        layout.start_of(range_id) for range_id in ordered_range_ids[step::step]
    ]
    if len(boundaries) >= MAX_SPANS:
        return []
    spans, read_bytes = [], []
    for low, end in pairwise([-(2**63), *boundaries, 2**63]):
        ranges = {
            name: table.layout.between(sizes[name], low, end - 1)
            for name, table in tables.items()
        }
        spans.append(Span(low, end - 1, ranges))
        read_bytes.append(
            sum(sizes[name][range_id] for name in ranges for range_id in ranges[name])
        )
    within_limits = (
        max(read_bytes) <= MAX_SPAN_BYTES
        and sum(read_bytes) <= MAX_READS_PER_BYTE * total_bytes
    )
    return spans if within_limits else []


def _join_span(
    spec: JoinSpec, tables: Mapping[str, KeyedTable], span: Span
) -> DataFrame:
    inputs = {}
    for name, table in tables.items():
        position = table.layout.position
        df = table.files.read(span.ranges[name]).drop(RANGE_COLUMN)
        span_df = df.filter(f"{position} >= {span.low}L AND {position} <= {span.high}L")
        # Force a sort-merge join; otherwise Spark would broadcast the table one small span at a time.
        inputs[name] = span_df.coalesce(1).hint("merge")
    return spec.build(inputs)
