"""Hot key detection and skew-aware joins.

Sampling only affects how the work is partitioned. Results never depend on it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.compare import to_ordinal
from freshjoin.functions.sql_text import quote

MIN_SLICE_ROWS = 20_000
MAX_SLICES = 4_096
SLICES_PER_PARTITION = 2
SAMPLES_PER_SLICE = 64


class SliceBoundary(NamedTuple):
    """A split point within a hot key's rows, expressed as a ``position`` value."""

    key: object
    border: list[int]


def position(df: DataFrame, key: str, order: Sequence[str]) -> str:
    """Build SQL for an ``array<bigint>`` that sorts each key's rows by ``order``, nulls first."""
    sort_exprs = [f"xxhash64({quote(key)})"]
    for name in order:
        sort_exprs += [
            f"IF({quote(name)} IS NULL, 0L, 1L)",
            f"zeroifnull({to_ordinal(df.schema[name])})",
        ]
    return f"array({', '.join(sort_exprs)})"


def find_slice_boundaries(
    df: DataFrame, key: str, order: Sequence[str] = (), slice_rows: int | None = None
) -> list[SliceBoundary]:
    """Find boundaries that split hot keys by ``order`` into slices of about ``slice_rows`` rows.

    Keys with fewer rows than a slice are not split. The default slice size is half a shuffle
    partition, and the slice count is capped at ``MAX_SLICES``, which bounds the result size.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = slice_rows or max(
        MIN_SLICE_ROWS, row_count // (num_partitions * SLICES_PER_PARTITION)
    )
    slice_rows = max(slice_rows, row_count // MAX_SLICES)
    if row_count <= slice_rows:
        return []
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    boundaries = (
        df.selectExpr(f"{quote(key)} AS key", f"{position(df, key, order)} AS border")
        .sample(samples_per_slice / slice_rows, seed=0)
        .selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY border) AS n")
        .filter(f"key IS NOT NULL AND n % {samples_per_slice} = 0")
    )
    return [SliceBoundary(row.key, row.border) for row in boundaries.collect()]


def find_hot_keys(df: DataFrame, key: str, slice_rows: int | None = None) -> list:
    """Return the keys that have too many rows for a single task."""
    return get_boundary_keys(find_slice_boundaries(df, key, slice_rows=slice_rows))


def get_boundary_keys(boundaries: Sequence[SliceBoundary]) -> list:
    """Return the distinct keys of the given slice boundaries."""
    return list({boundary.border[0]: boundary.key for boundary in boundaries}.values())


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split into hot key rows and all other rows. Both filters are pushed down to the Parquet scan."""
    key_col = F.col(quote(key))
    is_hot = key_col.isin(list(hot_keys))
    return df.filter(is_hot), df.filter(key_col.isNull() | ~is_hot)


def join_many_to_one(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, without shuffling the rows of hot keys.

    Their matching lookup rows are broadcast instead: at most one per entry in ``hot_keys``, as
    returned by ``find_hot_keys``. All other rows use a regular join. ``how`` can be any join type
    that drops unmatched rows of ``lookup``.
    """
    if not hot_keys:
        return df.join(lookup, key, how)
    (hot_df, regular_df), (hot_lookup, regular_lookup) = split_by_hot_keys(
        df, key, hot_keys
    ), split_by_hot_keys(lookup, key, hot_keys)
    return hot_df.join(F.broadcast(hot_lookup), key, how).union(
        regular_df.join(regular_lookup, key, how)
    )
