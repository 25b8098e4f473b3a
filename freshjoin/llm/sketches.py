"""Shingle sets and their bottom-k sketches: the k smallest values of one hash function.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text's set holds
its distinct runs of ``shingle_words`` words; a shorter text is one shingle, and one without words
has none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import xxhash

from freshjoin.llm.arrays import ByteTexts, Words, mix64, sorted_distinct
from freshjoin.llm.text import WHITE_SPACE

# Fills up the sketch of a small set. Hashes are kept below it.
NO_VALUE = np.iinfo(np.int64).max
# How much text a task should shingle at once.
BATCH_BYTES = 4 << 20
PARITY_BITS_PER_SHINGLE = 8
MAX_PARITY_BITS = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how carefully sketches look for them.

    ``miss_rate`` bounds the chance that the sketches of one truly similar pair hide it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if self.sampled_overlap < 1:
            raise ValueError(
                "sketch_size is too small for this threshold and miss_rate"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as the exact decimal that it was written as."""
        return Fraction(str(self.threshold))

    @cached_property
    def sampled_overlap(self) -> int:
        """How many of the k smallest values of a similar pair's union both sets have, at least."""
        k, p = self.sketch_size, self.ratio
        chances = accumulate(
            comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)
        )
        return sum(chance <= self.miss_rate for chance in chances)

    def is_reached(self, common, differing):
        """Whether sets with so many shingles in both, and in only one, are similar.

        The counts may be integers, arrays or columns. The comparison is exact.
        """
        top, bottom = self.ratio.as_integer_ratio()
        return bottom * common >= top * (common + differing)

    def required_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """How many values of a union sketch a set of each size shares with any set similar to it.

        For small sets the bound is certain and higher: either the sketch is the whole union, or
        it is limited by how few shingles may differ.
        """
        top, bottom = self.ratio.as_integer_ratio()
        whole_union = -(-set_sizes * top // bottom)
        few_differences = self.sketch_size - set_sizes * (bottom - top) // top
        return np.minimum(
            whole_union, np.maximum(few_differences, self.sampled_overlap)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The set itself, free of hashing."""
        words = text.lower().split()
        return set(
            zip(*(words[at:] for at in range(min(self.shingle_words, len(words)))))
        )

    def hashed_sets(self, texts: ByteTexts) -> Iterator[np.ndarray]:
        """The hashes of each text's set, in rising order."""
        words = Words.of(texts, WHITE_SPACE.encode())
        encoded = words.lower_cased().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        # Zeros after each text complete the one shingle of a short text.
        reach = self.shingle_words - 1
        padded = np.insert(
            word_hashes[encoded.indices], np.repeat(words.offsets[1:], reach), 0
        )
        hashes = np.zeros(len(padded) - reach, np.uint64)
        for step in range(self.shingle_words):
            hashes = mix64(hashes + padded[step : step + len(hashes)])
        hashes = np.minimum(hashes.view(np.int64), NO_VALUE - 1)
        for number, (first, end) in enumerate(pairwise(words.offsets.tolist())):
            start = first + number * reach
            count = max(end - first - reach, min(end - first, 1))
            yield sorted_distinct(hashes[start : start + count])


def union_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of sketches, how many of the k smallest values of their union are in both.

    Divided by the size of that union sketch, this estimates the Jaccard similarity without bias.
    """
    merged = np.sort(np.hstack([left, right]), axis=1)
    repeats = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != NO_VALUE)
    smaller_values = np.cumsum(~repeats, axis=1, dtype=np.int32)
    return np.count_nonzero(repeats & (smaller_values < left.shape[1]), axis=1)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A power of two of bits, each the parity of the hashes whose low bits point at it.

    Shingles in both of two sets cancel out, so their bitmaps differ in no more bits than the sets
    differ in shingles (Sandes, Teodoro and Melo, 2020).
    """
    wanted = max(64, min(MAX_PARITY_BITS, PARITY_BITS_PER_SHINGLE * len(hashes)))
    n_bits = 1 << wanted.bit_length() - 1
    return np.packbits(np.bincount(hashes & n_bits - 1, minlength=n_bits) & 1).view(
        np.int64
    )
