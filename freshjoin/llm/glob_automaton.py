"""Multi-pattern glob matching with the bit-parallel Shift-And algorithm.

Each pattern has a start bit and one bit per byte it must consume; the bits of all patterns are
packed into 64-bit words. Each input byte shifts the state left by one and masks it with that
byte's allowed transitions, and wildcards are states with self-loops (Baeza-Yates and Gonnet,
1992). Matching costs a few operations per word for each byte and never backtracks.
"""

import re
from collections.abc import Sequence

import numpy as np

from freshjoin.llm.arrays import ByteTexts

NO_MATCH = -1
MAX_STATE_WORDS = 1 << 17

ALL_BYTES = np.arange(256)
SEGMENT_BYTES = np.delete(ALL_BYTES, ord("/"))
CONTINUATION_BYTES = np.arange(0x80, 0xC0)
LEADING_BYTES = np.setdiff1d(SEGMENT_BYTES, CONTINUATION_BYTES)
TOKEN = re.compile(r"\*\*|\\.|.", re.DOTALL)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"([*?\\])", r"\\\1", text)


class GlobAutomaton:
    """An automaton that matches glob patterns against entire texts.

    ``**`` matches any sequence, ``*`` any sequence without a slash, and ``?`` any single character
    except a slash. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        compiled = [_compile_states(pattern) for pattern in patterns]
        state_counts = np.array([len(states) for states in compiled], np.int64)
        self._last_bits = np.cumsum(state_counts) - 1
        self.n_words = int(state_counts.sum()) // 64 + 1
        self._advance = np.zeros((256, self.n_words), np.uint64)
        self._stay = np.zeros((256, self.n_words), np.uint64)
        for bit, (entry_bytes, loop_bytes) in enumerate(
            s for states in compiled for s in states
        ):
            self._advance[entry_bytes, bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[loop_bytes, bit // 64] |= np.uint64(1 << bit % 64)
        self._start = self._mask(self._last_bits - state_counts + 1)
        self._accept = self._mask(self._last_bits)

    def first_match(self, texts: ByteTexts) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        lengths = texts.lengths
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, MAX_STATE_WORDS // self.n_words)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = (
                self._run(texts.data, texts.offsets[rows], lengths[rows]) & self._accept
            )
            matches[rows] = self._first_pattern(accepted)
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final state. Lengths must be descending so active texts come first."""
        states = np.tile(self._start, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for offset, n_active in enumerate(active_counts):
            state = states[:n_active]
            symbols = data[starts[:n_active] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:n_active] = (
                shifted & self._advance[symbols] | state & self._stay[symbols]
            )
        return states

    def _first_pattern(self, accepted: np.ndarray) -> np.ndarray:
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self._last_bits, lowest_bit), NO_MATCH
        )

    def _mask(self, bit_positions: np.ndarray) -> np.ndarray:
        flags = np.zeros(64 * self.n_words, np.bool_)
        flags[bit_positions] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _compile_states(pattern: str) -> list[tuple[list[int], list[int]]]:
    """Compile a pattern into states, each a pair of (incoming bytes, self-loop bytes)."""
    states = [([], [])]
    for token in TOKEN.findall(pattern):
        if token in ("*", "**"):
            states[-1][1].extend(SEGMENT_BYTES if token == "*" else ALL_BYTES)
        elif token == "?":
            states.append((list(LEADING_BYTES), list(CONTINUATION_BYTES)))
        else:
            states.extend(([byte], []) for byte in token[-1].encode())
    return states
