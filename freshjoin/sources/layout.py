"""Range partitioning of a stored table's keys across partition directories.

Changes are concentrated on the newest keys, so tables are partitioned by key *range*: a merge
rewrites only the few ranges it touches, whereas it would touch every hash bucket.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.concurrency import run_concurrently
from freshjoin.functions.compare import to_ordinal
from freshjoin.functions.sql_text import Key, is_in, key_columns, long_array
from freshjoin.operators.estimates import MAX_SKETCHES
from freshjoin.operators.keys import check_key

QUANTILES = 64
GROWTH_FACTOR = 8
RANGE_BYTES = 256 << 20
MAX_RANGES = 1 << 22
MAX_HOT_VALUES = 4096
SIZE_SAMPLE_ROWS = 10_000
# Smaller tables reach RANGE_BYTES only with rows of several kilobytes each.
MIN_ROWS_TO_SAMPLE = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Range partitions of equal ``width`` on one clustering column.

    The ``slots`` ranges starting at ``origin`` are numbered in key order, which allows partition
    pruning on key bounds. Keys outside them map to the same number of overflow ranges, modulo
    ``slots``, which caps the partition count no matter how sparse the keys are.

    If the column is not unique, null and each ``hot`` (skewed) value get a dedicated band of
    ranges, subpartitioned by row key, so that updating one row does not rewrite the whole band.
    ``position`` and ``row_position`` are SQL expressions that map the column and the row key to
    bigint ordinals.
    """

    column: str
    position: str
    origin: int
    width: int
    slots: int
    row_column: str
    row_position: str
    hot: tuple[int, ...] = ()
    band_widths: tuple[int, ...] = ()
    band_slots: tuple[int, ...] = ()

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Layout:
        """Deserialize a layout from the output of ``dataclasses.asdict``."""
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in data.items()}
        )

    @property
    def fitted_ranges(self) -> int:
        """The target number of ranges when the layout was fitted."""
        return self.slots // GROWTH_FACTOR

    def range_of(self, columns: Collection[str]) -> str:
        """Return a SQL expression for a row's range ID.

        If ``columns`` lacks the row key, rows in band ``b`` get ``-1 - b``, meaning the whole band.
        """
        cell = f"(zeroifnull({self.position}) DIV {self.width})"
        origin_cell = self._cell(self.origin)
        range_expr = (
            f"IF({cell} >= {origin_cell} AND {cell} <= {origin_cell + self.slots - 1}, "
            f"{cell} - ({origin_cell}), {self.slots} + pmod({cell}, {self.slots}))"
        )
        if self.band_slots:
            band = f"int(zeroifnull(array_position({long_array(self.hot)}, {self.position})))"
            start, width, slots = (
                f"{long_array(values)}[{band}]"
                for values in (self._band_starts, self.band_widths, self.band_slots)
            )
            subrange_expr = (
                f"{start} + pmod(zeroifnull({self.row_position}) DIV {width}, {slots})"
            )
            is_banded = f"{self.position} IS NULL OR {is_in(self.position, self.hot)}"
            band_range_expr = (
                subrange_expr if self.row_column in columns else f"-1 - {band}"
            )
            range_expr = f"IF({is_banded}, {band_range_expr}, {range_expr})"
        return f"CAST({range_expr} AS INT)"

    def resolve(self, ranges: Iterable[int]) -> list[int]:
        """Return sorted range IDs, expanding each negative ID to all ranges in its band."""
        range_ids, starts = set(), self._band_starts
        for range_id in ranges:
            range_ids.update(
                [range_id]
                if range_id >= 0
                else range(starts[-1 - range_id], starts[-range_id])
            )
        return sorted(range_ids)

    def between(
        self, ranges: Iterable[int], low: int | None, high: int | None
    ) -> list[int]:
        """Prune ``ranges`` to those that can contain an ordinal in ``[low, high]``."""
        low, high = -(2**63) if low is None else low, 2**63 if high is None else high
        first, last = (
            self._cell(bound) - self._cell(self.origin) for bound in (low, high)
        )
        ordered = range(max(first, 0), min(last + 1, self.slots))
        overflow = (
            range(self.slots, 2 * self.slots) if first < 0 or last >= self.slots else ()
        )
        bands = (
            -1 - band
            for band, value in enumerate(self.hot, start=1)
            if low <= value <= high
        )
        banded = set(self.resolve(bands))
        return [n for n in ranges if n in ordered or n in overflow or n in banded]

    def start_of(self, range_id: int) -> int:
        """Return the lowest ordinal in a key-ordered range."""
        cell = self._cell(self.origin) + range_id
        return cell * self.width if cell > 0 else (cell - 1) * self.width + 1

    def is_outgrown_by(self, rows: int) -> bool:
        """Return whether this row count calls for at least twice the fitted number of ranges."""
        return choose_range_count(rows) >= 2 * self.fitted_ranges

    def without_bands(self) -> Layout:
        """Return a copy without bands, for a table whose clustering column is unique."""
        return replace(self, hot=(), band_widths=(), band_slots=())

    def open_ended(self, min_width: int) -> Layout:
        """Return a layout for a steadily increasing column, like time, that never needs to wrap."""
        return replace(
            self.without_bands(), width=max(self.width, min_width), slots=1 << 17
        )

    @property
    def _band_starts(self) -> list[int]:
        return list(accumulate(self.band_slots, initial=2 * self.slots))

    def _cell(self, ordinal: int) -> int:
        """Divide the ordinal by the range width, truncating towards zero like SQL ``DIV``."""
        return ordinal // self.width if ordinal >= 0 else -(-ordinal // self.width)


class WriteDistribution(Enum):
    """How a load distributes rows before writing. Affects file layout only, never results."""

    CLUSTER = "sample and shuffle by key, so that no two files overlap"
    GATHER = "shuffle by range only, for rows that are too costly to compute again for a sample"
    KEEP = (
        "do not shuffle, for rows whose partitions hold separate runs of keys already"
    )


@dataclass(frozen=True)
class Extract:
    """A DataFrame with unique, non-null keys, its fitted layout and, if known, its row count.

    If the query plan is too large for one job, ``further`` holds the remaining chunks, which are
    written sequentially.
    """

    rows: DataFrame
    key: Sequence[str]
    layout: Layout
    size: int | None = None
    arrangement: WriteDistribution = WriteDistribution.CLUSTER
    further: Iterable[DataFrame] = ()


def check_extract(
    rows: DataFrame,
    key: Key,
    *,
    cluster_on: str | None = None,
    ranges: int | None = None,
) -> Extract:
    """Validate that keys are unique and non-null, and fit a layout with ``fit_extract``."""
    fit = partial(fit_extract, rows, key, cluster_on=cluster_on, ranges=ranges)
    return run_concurrently(rows.sparkSession, [partial(check_key, rows, key), fit])[1]


def fit_extract(
    rows: DataFrame,
    key: Key,
    *,
    cluster_on: str | None = None,
    ranges: int | None = None,
) -> Extract:
    """Fit a layout to the key distribution of ``rows``.

    The layout partitions on ``cluster_on`` (default: the first key column) into approximately
    ``ranges`` ranges (default: the result of ``choose_range_count``).
    """
    key = key_columns(key)
    column = cluster_on or key[0]
    row_column = next((name for name in key if name != column), column)
    ordinal = to_ordinal(rows.schema[column])
    row_ordinal = to_ordinal(rows.schema[row_column])
    ordinals_df = rows.selectExpr(
        f"{ordinal} AS position", f"{row_ordinal} AS row_position"
    )
    if row_column == column:
        row_count, quantiles = (
            ordinals_df.coalesce(MAX_SKETCHES)
            .selectExpr(*_distribution_aggregates("position"))
            .first()
        )
        ranges = regular_ranges = ranges or choose_range_count(
            row_count, _estimate_row_bytes(rows, row_count)
        )
        band_fields = {}
    else:
        row_count = ordinals_df.count()
        ranges = ranges or choose_range_count(
            row_count, _estimate_row_bytes(rows, row_count)
        )
        (regular_ranges, quantiles), band_fields = _fit_bands(
            ordinals_df, max(row_count / ranges, 1)
        )
    quantiles = quantiles or [0]
    width = _choose_range_width(quantiles, regular_ranges)
    # Clamp the origin so that extreme outliers land in the overflow ranges, not all other keys.
    origin = max(quantiles[0], quantiles[len(quantiles) // 2] - 2 * ranges * width)
    slots = ranges * GROWTH_FACTOR
    layout = Layout(
        column, ordinal, origin, width, slots, row_column, row_ordinal, **band_fields
    )
    return Extract(rows, key, layout, row_count)


def choose_range_count(rows: int, row_bytes: float = 0) -> int:
    """Return the target number of ranges for a table, e.g. 50 for ten million small rows.

    More ranges reduce write amplification in merges; fewer avoid small files. Square-root scaling
    balances the two costs until a range reaches ``RANGE_BYTES``, after which range size is fixed.
    """
    target_count = max(1, math.sqrt(rows) / 64, rows * row_bytes / RANGE_BYTES)
    return min(MAX_RANGES, math.ceil(target_count))


def _estimate_row_bytes(rows: DataFrame, row_count: int) -> float:
    """Estimate the average uncompressed row size, or return 0 for a table too small to sample."""
    if row_count < MIN_ROWS_TO_SAMPLE:
        return 0
    size_expr = "octet_length(CAST(struct(*) AS STRING))"
    sample = rows.selectExpr(size_expr).take(SIZE_SAMPLE_ROWS)
    return sum(row[0] for row in sample) / len(sample)


def _fit_bands(
    ordinals_df: DataFrame, rows_per_range: float
) -> tuple[tuple[int, list[int]], dict]:
    """Return the range count and quantiles of regular values, and the ``Layout`` band fields.

    Null and hot values get bands. A value is hot if it alone would fill more than half a range.
    """
    counts_df = ordinals_df.filter("position IS NOT NULL").groupBy("position").count()
    hot_df = counts_df.filter(f"count > {max(rows_per_range / 2, 1)}").orderBy(
        F.desc("count"), "position"
    )
    hot_values = sorted(row.position for row in hot_df.take(MAX_HOT_VALUES))
    hot_band_expr = f"nullif(array_position({long_array(hot_values)}, position), 0)"
    band_expr = f"IF(position IS NULL, 0, {hot_band_expr}) AS band"
    by_band = (
        ordinals_df.selectExpr("*", band_expr).coalesce(MAX_SKETCHES).groupBy("band")
    )
    stats = by_band.agg(
        *map(
            F.expr, _distribution_aggregates("IF(band IS NULL, position, row_position)")
        )
    ).collect()
    distributions = {
        band: (math.ceil(count / rows_per_range), quantiles)
        for band, count, quantiles in stats
    }
    # If there are no nulls yet, assume that future ones will have consecutive row keys.
    bands = [
        distributions.get(band, (1, [0, int(rows_per_range)]))
        for band in range(len(hot_values) + 1)
    ]
    return distributions.get(None, (1, [])), {
        "hot": tuple(hot_values),
        "band_widths": tuple(
            _choose_range_width(quantiles, ranges) for ranges, quantiles in bands
        ),
        "band_slots": tuple(ranges * GROWTH_FACTOR for ranges, _ in bands),
    }


def _distribution_aggregates(value_expr: str) -> list[str]:
    """Return SQL aggregates for the row count and the approximate quantiles of an expression."""
    percentiles = ", ".join(f"{k / QUANTILES}D" for k in range(QUANTILES + 1))
    return ["count(*)", f"percentile_approx({value_expr}, array({percentiles}), 1000)"]


def _choose_range_width(quantiles: Sequence[int], ranges: int) -> int:
    """Return a width that splits the dense part of the distribution into ``ranges`` ranges.

    Using the lower quartile of the spans between quantiles ignores gaps and extreme outliers,
    either of which would otherwise put most rows in a single range.
    """
    n_intervals = len(quantiles) - 1
    ranges = max(1, ranges)
    if n_intervals < 1:
        return 1
    stride = max(1, n_intervals // ranges)
    spans = sorted(high - low for low, high in zip(quantiles, quantiles[stride:]))
    return min(2**63 - 1, spans[len(spans) // 4] * n_intervals // (stride * ranges) + 1)
