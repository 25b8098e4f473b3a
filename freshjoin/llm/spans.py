"""Utilities for merging half-open spans and removing them from byte strings."""

from collections.abc import Iterable

import numpy as np


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), np.bool_)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def merge_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans over concatenated texts without crossing text boundaries.

    Returns the text index, start and end of each merged span.
    """
    # Shift text i by i positions so that spans in different texts are never adjacent.
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts, ends = merge_spans(starts + text_indices, ends + text_indices)
    text_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
    )
    return text_indices, starts - text_indices, ends - text_indices


def remove_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given spans removed. Spans must be sorted and disjoint."""
    parts, position = [], 0
    for start, end in spans:
        parts.append(data[position:start])
        position = end
    return b"".join([*parts, data[position:]])
