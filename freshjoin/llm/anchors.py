"""Anchors: partition keys shared by identical byte windows and by most adjacent windows.

A window's anchor is its minimizer (Roberts et al., 2004), the minimum hash of the shorter seeds it
contains. Partitioning by anchor co-locates identical windows and lets a run of adjacent windows
be shuffled as a single text segment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from freshjoin.llm.arrays import (
    ByteTexts,
    expand_counts,
    positions_to_run_ids,
    mix64,
    sorted_distinct,
    is_run_start,
)

# Hash in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 15
BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorSegments:
    """Runs of consecutive windows that share an anchor, within a buffer of concatenated texts."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: ByteTexts, window_size: int) -> AnchorSegments:
        """Build segments covering every window within a single text, ordered by start offset."""
        run_starts, run_anchors = _anchor_runs(
            texts.data, window_size, seed=(window_size + 1) // 2
        )
        window_ends = np.maximum(
            texts.offsets[1:] - window_size + 1, texts.offsets[:-1]
        )
        boundaries = sorted_distinct(
            np.concatenate([run_starts, texts.offsets, window_ends])
        )
        text_ids = positions_to_run_ids(boundaries[:-1], texts.offsets)
        in_bounds = boundaries[:-1] < window_ends[text_ids]
        starts = boundaries[:-1][in_bounds]
        anchors = mix64(run_anchors[positions_to_run_ids(starts, run_starts)])
        return cls(text_ids[in_bounds], starts, np.diff(boundaries)[in_bounds], anchors)

    def __getitem__(self, indexer: np.ndarray) -> AnchorSegments:
        return AnchorSegments(*(field[indexer] for field in vars(self).values()))

    def cut(self, max_windows: int) -> AnchorSegments:
        """Split segments so that each has at most ``max_windows`` windows."""
        parent_ids, chunk_ids = expand_counts(-(-self.n_windows // max_windows))
        parents = self[parent_ids]
        offsets = chunk_ids * max_windows
        n_windows = np.minimum(parents.n_windows - offsets, max_windows)
        return AnchorSegments(
            parents.owners, parents.starts + offsets, n_windows, parents.anchors
        )


def window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` bytes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * ODD_MULTIPLIER + right

    return _rolling_reduce(BYTE_HASHES.take(data), window_size, combine_hashes)


def _anchor_runs(
    data: np.ndarray, window_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and value of each anchor run, using seeds of ``seed`` bytes."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - window_size + 1, CHUNK_BYTES):
        seed_hashes = window_hashes(
            data[offset : offset + CHUNK_BYTES + window_size - 1], seed
        )
        minimizers = _rolling_reduce(seed_hashes, window_size - seed + 1, np.minimum)
        changes = np.flatnonzero(is_run_start(minimizers))
        starts.append(offset + changes)
        anchors.append(minimizers[changes])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changes = is_run_start(anchors)
    return starts[changes], anchors[changes]


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
