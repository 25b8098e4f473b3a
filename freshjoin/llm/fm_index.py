"""An FM-index over integer symbols, with vectorized multi-pattern search.

The index stores the Burrows-Wheeler transform of a sequence in a wavelet tree, along with a
sampled suffix array (Ferragina and Manzini, 2000; Grossi, Gupta and Vitter, 2003).
"""

import numpy as np

from freshjoin.llm.arrays import expand_counts, lengths_to_offsets, is_run_start

END = 0


class RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(64 * (len(bits) // 64 + 1), np.bool_)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A balanced wavelet tree, with the nodes of each level concatenated into one bit vector.

    Descending from a position to a symbol's leaf yields the number of smaller symbols plus that
    symbol's rank at the position. This is the LF-mapping used by both backward search and locate.
    """

    def __init__(self, symbols: np.ndarray):
        height = max(1, int(symbols.max()).bit_length())
        symbol_offsets = lengths_to_offsets(np.bincount(symbols, minlength=1 << height))
        symbols = symbols.astype(np.min_scalar_type(symbols.max()))
        self._levels = []
        for shift in reversed(range(height)):
            prefixes = symbols >> shift
            bits = RankedBits(prefixes & 1)
            child_starts = symbol_offsets[: -1 : 1 << shift]
            self._levels.append(
                (shift, bits, bits.rank(child_starts[::2]), child_starts[1::2])
            )
            symbols = symbols[np.argsort(prefixes, kind="stable")]

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves of ``symbols``, defaulting to the symbol at each position."""
        nodes = np.zeros(len(positions), np.int64)
        for shift, bits, ones_before_node, right_starts in self._levels:
            is_right = (
                bits.get(positions) if symbols is None else symbols >> shift & 1 == 1
            )
            ones = bits.rank(positions) - ones_before_node[nodes]
            positions = np.where(is_right, right_starts[nodes] + ones, positions - ones)
            nodes = 2 * nodes + is_right
        return positions


class FmIndex:
    """An FM-index over a sequence of positive integers."""

    def __init__(self, sequence: np.ndarray, sample_step: int = 16):
        sequence = np.append(sequence, END)
        suffixes = suffix_array(sequence)
        is_sampled = suffixes % sample_step == 0
        self._size = len(sequence)
        self._top_symbol = sequence.max()
        self._transform = WaveletTree(sequence[suffixes - 1])
        self._sampled_rows = RankedBits(is_sampled)
        self._sampled_positions = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern id and position of each match of ``symbols[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active_ids = np.arange(len(starts))
        remaining = lengths - 1
        while len(active_ids):
            query_symbols = symbols[starts[active_ids] + remaining]
            low[active_ids] = self._transform.descend(low[active_ids], query_symbols)
            high[active_ids] = np.where(
                query_symbols <= self._top_symbol,
                self._transform.descend(high[active_ids], query_symbols),
                low[active_ids],
            )
            is_active = (low[active_ids] < high[active_ids]) & (remaining > 0)
            active_ids = active_ids[is_active]
            remaining = remaining[is_active] - 1
        pattern_ids, row_offsets = expand_counts(high - low)
        return pattern_ids, self._locate(low[pattern_ids] + row_offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to sequence positions by LF-mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled_rows.get(rows)
            sample_indices = self._sampled_rows.rank(rows[is_sampled])
            positions[pending[is_sampled]] = (
                self._sampled_positions[sample_indices] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The sequence must end with a unique ``END``.

    The first round compares as many symbols as fit in an integer; later rounds re-sort only ties.
    """
    size = len(sequence)
    symbol_bits = max(1, int(sequence.max()).bit_length())
    prefix_length = min(size, 63 // symbol_bits)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= sequence[offset:]
    suffixes = np.arange(size)
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[rows[order]]
        is_first = is_run_start(keys[order])
        suffixes[rows] = sorted_suffixes
        ranks[sorted_suffixes] = np.maximum.accumulate(np.where(is_first, rows, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        rows = rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
