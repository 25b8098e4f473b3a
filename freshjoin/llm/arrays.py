"""NumPy views of Arrow batches for vectorized processing within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class ByteTexts:
    """Texts in a contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> ByteTexts:
        """Create a view of a string or binary column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to ``byte_class``."""
        lookup_table = bytes(value in byte_class for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), np.bool_)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Word indices for text ``i`` start at ``offsets[i]``."""

    texts: ByteTexts
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ByteTexts, separators: bytes) -> Words:
        """Split texts into maximal runs of non-separator bytes. Words never span two texts."""
        in_word = ~texts.mask(separators)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, in_word, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def lower_cased(self) -> pa.LargeBinaryArray:
        """Return all words in order, with ASCII letters lowercased."""
        word_bytes = np.frombuffer(
            self.texts.data[self.in_word].tobytes().lower(), np.uint8
        )
        return ByteTexts(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(counts)[run_ids]


def positions_to_run_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), np.bool_)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than ``np.unique`` on integers."""
    values = np.sort(values)
    return values[is_run_start(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_bytes(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1, int(positions_to_run_ids(offsets[start] + max_bytes, offsets))
        )
        yield slice(start, end)
        start = end


def byte_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound task memory usage."""
    for batch in batches:
        for row_slice in split_batches_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks, so memory retained by Arrow would accumulate over stages.
        pa.default_memory_pool().release_unused()
