"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string set.

Round ``j`` inserts the suffix of length ``j`` of every string, reading one symbol from each.
Suffixes are never compared directly: the position of a new suffix and its longest common prefix
(LCP) with each neighbour are derived from one scan of the previous round's arrays (Bauer, Cox and
Rosone, 2013; Cox, Garofalo, Rosone and Sciortino, 2016).
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.task_files import SpillFolder

# Sentinel before every string. Bytes are stored as value + 1, which fits because UTF-8 has no 0xFF.
BOUNDARY = 0


class Collection:
    """A collection of short UTF-8 strings, stored column-wise starting from the last byte.

    The sorted suffixes begin with the empty suffix of each string, in input order. For each suffix,
    ``bwt`` holds the preceding symbol and ``lcp`` the LCP length in bytes with the previous suffix.
    """

    def __init__(self, strings: ByteTexts):
        self.lengths = strings.lengths
        from_end = np.arange(1, self.lengths.max() + 2)[:, None]
        in_bounds = from_end <= self.lengths
        self._columns = np.full(in_bounds.shape, BOUNDARY, np.uint8)
        self._columns[in_bounds] = (
            strings.data[(strings.offsets[1:] - from_end)[in_bounds]] + 1
        )
        # Row indices and string ids of the suffixes inserted in the previous round.
        self._newest_rows = self._newest_strings = np.arange(len(strings))

    def insert_column(
        self, suffix_length: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the suffixes of the given length into the BWT and LCP of all shorter suffixes."""
        if suffix_length == 0:
            return self._columns[0], np.zeros(len(self.lengths), lcp.dtype)
        if suffix_length >= len(self._columns):
            return bwt, lcp

        # Sorting by (symbol, row) gives the tail rows of all non-empty suffixes in suffix order.
        # Pack both into one integer key, because sorting values is much faster than an argsort.
        key_type, row_bits = (np.uint32, 24) if len(bwt) <= 1 << 24 else (np.uint64, 56)
        keys = bwt.astype(key_type) << row_bits | np.arange(len(bwt), dtype=key_type)
        symbols = bwt[self._newest_rows]
        active = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == BOUNDARY) :
        ]
        tail_keys = keys[self._newest_rows[active]]
        keys.sort()
        ranks = np.searchsorted(keys, tail_keys)
        rows = ranks + len(
            active
        )  # Active strings have an empty suffix but no sentinel yet.
        self._newest_rows, self._newest_strings = rows, self._newest_strings[active]

        is_old = np.ones(len(bwt) + len(rows), np.bool_)
        is_old[rows] = False
        new_bwt = np.empty(len(is_old), np.uint8)
        new_lcp = np.empty(len(is_old) + 1, lcp.dtype)
        new_bwt[is_old], new_lcp[:-1][is_old] = bwt, lcp
        new_bwt[rows] = self._columns[suffix_length].take(self._newest_strings)

        # Only inserted suffixes and their successors have a new predecessor and need a new LCP.
        neighbours = keys.take(ranks[:, None] + np.arange(-1, 2), mode="clip")
        lcp_pairs = _compute_neighbor_lcps(
            lcp, neighbours >> row_bits, neighbours & (1 << row_bits) - 1
        )
        new_lcp[rows], new_lcp[rows + 1] = lcp_pairs.T
        return new_bwt, new_lcp[:-1]

    def suffix_array(self, bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and start offset of each suffix, recovered by LF-mapping."""
        n_strings = len(self.lengths)
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        string_ids = np.empty(len(bwt), np.int32)
        starts = np.empty(len(bwt), np.int32)
        rows = active_ids = np.arange(n_strings)
        remaining = self.lengths
        while len(rows):
            string_ids[rows], starts[rows] = active_ids, remaining
            is_active = remaining > 0
            rows = lf_mapping[rows[is_active]]
            active_ids = active_ids[is_active]
            remaining = remaining[is_active] - 1
        return string_ids, starts


def build_transforms(
    collections: Sequence[Collection], spill_folder: SpillFolder, rounds_per_pass: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the complete ``bwt`` and ``lcp`` arrays of each collection.

    Intermediate arrays are spilled to disk. Each pass streams one spill file into the next and
    inserts ``rounds_per_pass`` columns per collection, so only one collection's arrays are in
    memory at a time.
    """
    max_len = max(
        (int(collection.lengths.max()) for collection in collections), default=0
    )
    schema = pa.schema(
        {"bwt": pa.uint8(), "lcp": pa.from_numpy_dtype(np.min_scalar_type(max_len))}
    )

    def insert_columns(
        batches: Iterator[pa.RecordBatch], suffix_lengths: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        for collection, batch in zip(collections, batches, strict=True):
            arrays = batch["bwt"].to_numpy(), batch["lcp"].to_numpy()
            for suffix_length in suffix_lengths:
                arrays = collection.insert_column(suffix_length, *arrays)
            yield pa.record_batch(list(arrays), schema=schema)

    batches = iter([pa.RecordBatch.from_pylist([], schema)] * len(collections))
    for suffix_lengths in batched(range(max_len + 1), rounds_per_pass):
        batches = spill_folder.spill(schema, insert_columns(batches, suffix_lengths))
    return ((batch["bwt"].to_numpy(), batch["lcp"].to_numpy()) for batch in batches)


def _compute_neighbor_lcps(
    lcp: np.ndarray, symbols: np.ndarray, tails: np.ndarray
) -> np.ndarray:
    """Return the LCP of the middle suffix of each triple with its predecessor and successor.

    Each suffix is given as its first symbol and the row of its tail. If the symbols match, the
    result is one plus the range minimum of ``lcp`` between the tail rows.
    """
    tails = np.where(symbols == symbols[:, 1:2], tails, tails[:, 1:2]).astype(np.int64)
    min_lcp = np.minimum.reduceat(
        np.concatenate([lcp[1:], lcp[:1]]), tails.ravel()
    ).reshape(-1, 3)
    return (min_lcp[:, :2] + 1) * (tails[:, :2] < tails[:, 1:])
