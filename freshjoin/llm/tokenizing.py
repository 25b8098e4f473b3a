"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from freshjoin.llm.arrays import (
    ByteTexts,
    slice_by_bytes,
    lengths_to_offsets,
    sorted_distinct,
)

ID_TYPE = np.dtype(np.int32)
PIECES_PER_CALL = 4096
MAX_CACHED_PIECES = 340_000  # About 50 MB.
MAX_CACHED_PIECE_BYTES = 48


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A byte-level tokenizer always starts a new token where a word ends. Splitting there and encoding
    only uncached pieces gives the same ids in a fraction of the time. Other tokenizer types fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._in_added_tokens = "".join(
            token.content for token in added_tokens.values()
        ).encode()
        self._token_bytes = (
            _token_bytes(tokenizer) if _splits_at_word_boundaries(tokenizer) else None
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: ByteTexts, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id``."""
        splits = texts.offsets
        if self._token_bytes is not None:
            splits = np.concatenate(
                [
                    splits,
                    _find_word_boundaries(texts, never_before=self._in_added_tokens),
                ]
            )
        splits = sorted_distinct(splits)
        pieces = ByteTexts(texts.data, splits).to_arrow().dictionary_encode()
        packed = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded = ByteTexts.of(pa.array(packed, pa.large_binary()).take(pieces.indices))
        offsets = (
            encoded.offsets[np.searchsorted(splits, texts.offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(encoded.data.view(ID_TYPE), offsets[1:], end_id)
        return slice_by_bytes(offsets + np.arange(len(offsets)), ids)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed ids of distinct pieces, encoding any cache misses.

        Frequent words tend to appear early, so they are cached before the cache fills up.
        """
        results = list(map(self._known.get, pieces))
        cache_misses = (i for i, ids in enumerate(results) if ids is None)
        for indices in batched(cache_misses, PIECES_PER_CALL):
            has_capacity = len(self._known) < MAX_CACHED_PIECES
            for i, ids in zip(
                indices, self._encode([pieces[i] for i in indices]), strict=True
            ):
                results[i] = ids
                if has_capacity and len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                    self._known[pieces[i]] = ids
        return results

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        if self._token_bytes is None:
            encodings = encode([piece.decode() for piece in pieces])
            return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        # Concatenate adjacent pieces that meet at a word boundary; one string is cheaper to encode.
        joined = ByteTexts.of(pa.array(pieces, pa.large_binary()))
        splits = np.setdiff1d(
            joined.offsets, _find_word_boundaries(joined, self._in_added_tokens), True
        )
        strings = (
            ByteTexts(joined.data, splits)
            .to_arrow()
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.array(encode([strings], is_pretokenized=True)[0].ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), joined.offsets
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
        ]


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(getattr(tokenizer.model, option, None) for option in model_options)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, by id. A byte-level token has one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _find_word_boundaries(texts: ByteTexts, never_before: bytes) -> np.ndarray:
    """Return the byte offsets of word ends, excluding those followed by a ``never_before`` byte.

    A word ends where an ASCII non-letter follows a Latin letter, or where a space follows a
    visible character.
    """
    data = texts.data
    is_letter = (data | 0x20) - ord("a") < 26
    is_letter[1:] |= (data[:-1] == 0xC3) & (
        data[1:] | 0x20 != 0xB7
    )  # U+00C0 to U+00FF, except U+00D7 and U+00F7.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)  # U+00C0 to U+07FF.
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_word_end |= is_visible[:-1] & (data[1:] == ord(" "))
    return np.flatnonzero(is_word_end & ~texts.mask(never_before)[1:]) + 1
