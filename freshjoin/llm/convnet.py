"""A small byte-level convolutional network, with training and inference in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer to produce a score. The mean chunk score is added to the prior
log-odds to give the text's logit. For a text shorter than one chunk, the score is scaled by the
fraction of the chunk it fills, so an empty text gets the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freshjoin.llm.arrays import ByteTexts, expand_counts

CHUNK_BYTES = 384
CHUNK_STRIDE = 368
FILTER_WIDTH = 5
EMBEDDING_SIZE = 8
N_FILTERS = 32
N_HIDDEN = 16
PADDING = 256
# Small enough for all intermediate results to fit in the CPU cache.
CHUNKS_PER_BATCH = 8

SMALL_LETTERS = np.arange(ord("a"), ord("z") + 1)
CAPITALS = np.arange(ord("A"), ord("Z") + 1)
DIGITS = np.arange(ord("0"), ord("9") + 1)
NON_ASCII = np.arange(0x80, 0x100)


def chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed for each text length. An empty text has one chunk."""
    return 1 + -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def extract_chunks(
    texts: ByteTexts, text_ids: np.ndarray, chunk_ids: np.ndarray
) -> np.ndarray:
    """Return a symbol matrix whose row ``i`` is chunk ``chunk_ids[i]`` of text ``text_ids[i]``.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    offsets = texts.offsets[text_ids]
    ends = texts.offsets[text_ids + 1]
    starts = np.maximum(
        offsets, np.minimum(offsets + chunk_ids * CHUNK_STRIDE, ends - CHUNK_BYTES)
    )
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, PADDING, np.int16)
    chunks[in_bounds] = texts.data[positions[in_bounds]]
    return chunks


@dataclass
class ByteConvNet:
    """The network's weights, with its forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    prior: float = 0.0

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteConvNet:
        """Create a network with random filters and a zero output layer, so it always predicts 0.5.

        Bytes in the same character class share an initial embedding, so they diverge only as far
        as the labels require.
        """

        def init_weights(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return (rng.standard_normal((n_rows, n_cols)) / fan_in**0.5).astype(
                np.float32
            )

        window_size = FILTER_WIDTH * EMBEDDING_SIZE
        embedding = init_weights(PADDING + 1, EMBEDDING_SIZE, EMBEDDING_SIZE)
        for char_class in (
            np.concatenate([SMALL_LETTERS, NON_ASCII]),
            CAPITALS,
            DIGITS,
        ):
            embedding[char_class] = embedding[char_class[0]]
        return cls(
            embedding=embedding,
            filters=init_weights(N_FILTERS, window_size, window_size),
            hidden=init_weights(N_FILTERS, N_HIDDEN, N_FILTERS),
            hidden_bias=np.zeros(N_HIDDEN, np.float32),
            output=np.zeros(N_HIDDEN, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable arrays, in field order."""
        return [field for field in vars(self).values() if isinstance(field, np.ndarray)]

    @property
    def is_trained(self) -> bool:
        """Whether any output weight is non-zero, so that predictions depend on the input."""
        return bool(self.output.any())

    def probabilities(self, texts: ByteTexts) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        counts = chunk_counts(texts.lengths)
        text_ids, chunk_ids = expand_counts(counts)
        scores = np.empty(len(text_ids))
        for start in range(0, len(text_ids), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            windows = self._windows(
                extract_chunks(texts, text_ids[batch], chunk_ids[batch])
            )
            pooled = self._responses(windows).max(axis=2).astype(np.float64)
            scores[batch] = self._activations(pooled) @ self.output + self.output_bias
        fill_ratio = np.minimum(texts.lengths / CHUNK_BYTES, 1)
        return _sigmoid(
            self.prior + fill_ratio * np.bincount(text_ids, scores) / counts
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteConvNet:
        """Compute the mean cross-entropy gradient. ``chunks[i]`` holds chunks from text ``i``."""
        n_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        feature_maps = self._responses(windows)
        peaks = feature_maps.argmax(axis=2)
        pooled = np.take_along_axis(feature_maps, peaks[:, :, None], axis=2)[:, :, 0]
        activations = self._activations(pooled)
        chunk_weights = (chunks != PADDING).mean(
            axis=1, dtype=pooled.dtype
        ) / chunks_per_text
        scores = chunk_weights * (activations @ self.output + self.output_bias)
        logits = self.prior + scores.reshape(n_texts, chunks_per_text).sum(axis=1)

        d_scores = chunk_weights * np.repeat(
            (_sigmoid(logits) - labels) / n_texts, chunks_per_text
        )
        d_hidden = d_scores[:, None] * self.output * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling routes the gradient only to each filter's argmax window.
        rows = np.arange(len(chunks))[:, None]
        peak_symbols = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            rows, peaks
        ].ravel()
        d_windows = (d_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING_SIZE)
        return ByteConvNet(
            embedding=np.stack(
                [np.bincount(peak_symbols, d, PADDING + 1) for d in d_windows.T], 1
            ),
            filters=np.einsum("cf,cfw->fw", d_pooled, windows[rows, peaks]),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_scores @ activations,
            output_bias=d_scores.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the flattened byte embeddings of each convolution window in each chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, axis=1)
        return np.ascontiguousarray(windows[:, ::EMBEDDING_SIZE])

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return self.filters @ windows.transpose(0, 2, 1)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam. Training is deterministic for the same config and examples.

    A fraction ``scrambled_share`` of the examples is augmented by permuting the alphabet, so that
    with few labels the model learns the structure of good text rather than its vocabulary. Set it
    to 0 if labels depend on the wording.
    """

    steps: int = 600
    texts_per_step: int = 32
    chunks_per_text: int = 2
    scrambled_share: float = 0.9
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


def train(
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ByteConvNet:
    """Fit a network to texts labelled 0 or 1. The chunks of text ``i`` start at ``offsets[i]``.

    Each step samples a class-balanced batch, and the prior restores the true class odds. If either
    class has no examples, the network always predicts the smoothed frequency of label 1.
    """
    rng = np.random.default_rng(config.seed)
    network = ByteConvNet.untrained(rng)
    ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network.weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if all(map(len, ids_by_class)) else 0):
        text_ids = np.ravel(
            [rng.choice(ids, config.texts_per_step // 2) for ids in ids_by_class]
        )
        shape = (len(text_ids), config.chunks_per_text)
        examples = chunks[
            rng.integers(offsets[text_ids, None], offsets[text_ids + 1, None], shape)
        ]
        for i in np.flatnonzero(rng.random(len(text_ids)) < config.scrambled_share):
            examples[i] = _random_alphabet(rng)[examples[i]]
        gradient = network.gradient(examples, labels[text_ids].astype(np.float32))
        learning_rate = config.learning_rate * min(
            1.0, 2 * (1 - (step - 1) / config.steps)
        )
        for weights, grad, m, v in zip(
            network.weights,
            gradient.weights,
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + config.weight_decay * weights)
    network.prior = float(
        np.log((len(ids_by_class[1]) + 1) / (len(ids_by_class[0]) + 1))
    )
    return network


def _random_alphabet(rng: np.random.Generator) -> np.ndarray:
    symbols = np.arange(PADDING + 1)
    permutation = rng.permutation(len(CAPITALS))
    symbols[SMALL_LETTERS], symbols[CAPITALS] = (
        SMALL_LETTERS[permutation],
        CAPITALS[permutation],
    )
    return symbols


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
