"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. A chunk's byte embeddings are convolved with learned
filters, max-pooled, and passed through a hidden layer to produce a feature vector. The features are
averaged over all chunks to predict one probability, so chunks are weighted equally at any text length.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flowwarden.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_bytes_and_offsets,
)
from flowwarden.llm.descent import adam_minimize

CHUNK_BYTES = 128
_OVERLAP = 8
_PADDING = 0xFF
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 32
_HIDDEN = 16
_CHUNKS_IN_CACHE = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 48, 3


def count_chunks(sizes: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed for each text, given its size in bytes."""
    return 1 + -(-np.maximum(sizes - CHUNK_BYTES, 0) // (CHUNK_BYTES - _OVERLAP))


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced chunks that fully cover each text, with per-text offsets into the chunks.

    Chunks overlap by more than the filter width. A short or empty text produces one chunk, padded
    with a byte that never occurs in UTF-8.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(text_offsets)
    max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = count_chunks(sizes)
    offsets = lengths_to_offsets(counts)
    text_idx = offsets_to_parent_indices(offsets)
    starts = (
        (np.arange(len(text_idx)) - offsets[text_idx])
        * max_starts[text_idx]
        // np.maximum(counts - 1, 1)[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        text_offsets[text_idx] + starts
    ]
    for short_text_idx in np.flatnonzero(sizes < CHUNK_BYTES):
        chunks[offsets[short_text_idx], sizes[short_text_idx] :] = _PADDING
    return chunks, offsets


class ByteNetwork:
    """A byte-level convolutional classifier. Predicts probability 0.5 for every text until trained."""

    def __init__(self, seed: int = 0):
        self.random = np.random.default_rng(seed)
        self.embedding = self._draw(256, _EMBEDDING, scale=0.3)
        self.filters = self._draw(
            _WIDTH * _EMBEDDING, _FILTERS, scale=(_WIDTH * _EMBEDDING) ** -0.5
        )
        self.hidden = self._draw(_FILTERS, _HIDDEN, scale=_FILTERS**-0.5)
        self.hidden_bias = np.zeros(_HIDDEN, np.float32)
        self.output = np.zeros(_HIDDEN, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given the output of ``split_into_chunks``."""
        batches = np.array_split(chunks, -(-len(chunks) // _CHUNKS_IN_CACHE))
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._combine(pooled, offsets)[2]

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the texts' mean cross-entropy loss with respect to each of the ``parameters``."""
        activations = self._responses(chunks)
        counts = np.diff(offsets)
        pooled = activations.max(axis=0)
        max_positions = activations.argmax(axis=0)
        features, mean_features, probabilities = self._combine(pooled, offsets)

        d_logits = (probabilities - labels) / len(labels)
        d_hidden = (
            np.repeat(d_logits / counts, counts)[:, None]
            * self.output
            * (1 - features**2)
        )
        d_pooled = (d_hidden @ self.hidden.T).astype(self.filters.dtype)
        # Max pooling only backpropagates to the bytes in each filter's argmax window. Sum by offset, byte and filter.
        offset = np.arange(_WIDTH)[:, None, None]
        window_bytes = chunks[np.arange(len(chunks))[:, None], max_positions + offset]
        flat_idx = (offset * 256 + window_bytes) * _FILTERS + np.arange(_FILTERS)
        grad_sums = np.bincount(
            flat_idx.ravel(), np.tile(d_pooled.ravel(), _WIDTH), _WIDTH * 256 * _FILTERS
        )
        grad_sums = grad_sums.reshape(_WIDTH, 256, _FILTERS)
        return [
            (
                grad_sums
                @ self.filters.reshape(_WIDTH, _EMBEDDING, _FILTERS).transpose(0, 2, 1)
            ).sum(axis=0),
            (self.embedding.T @ grad_sums).reshape(self.filters.shape),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            mean_features.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def draw_steps(self, offsets: np.ndarray, n_steps: int) -> np.ndarray:
        """Sample texts, then chunks of each, for every minibatch. Return chunk indices shaped (step, text, sample)."""
        batches = np.empty((n_steps, _TEXTS_PER_STEP * _CHUNKS_PER_TEXT), np.int64)
        for batch in batches:
            text_idx = np.repeat(
                self.random.integers(len(offsets) - 1, size=_TEXTS_PER_STEP),
                _CHUNKS_PER_TEXT,
            )
            batch[:] = self.random.integers(offsets[text_idx], offsets[text_idx + 1])
        return batches.reshape(n_steps, _TEXTS_PER_STEP, _CHUNKS_PER_TEXT)

    def train(
        self, chunks: np.ndarray, labels: np.ndarray, batches: np.ndarray
    ) -> None:
        """Run one Adam step per batch of chunk indices. Each chunk has its text's label, between 0 and 1."""
        batch_offsets = np.arange(_TEXTS_PER_STEP + 1) * _CHUNKS_PER_TEXT
        gradients = (
            self.gradients(chunks[batch.ravel()], batch_offsets, labels[batch[:, 0]])
            for batch in batches
        )
        adam_minimize(self.parameters, lambda: next(gradients), len(batches), rate=0.02)

    def _draw(self, *shape: int, scale: float) -> np.ndarray:
        return self.random.normal(0, scale, shape).astype(np.float32)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, shaped (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ]
        rows = windows.transpose(1, 0, 2).reshape(-1, len(self.filters))
        return (rows @ self.filters).reshape(-1, len(chunks), _FILTERS)

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean_features = (
            np.add.reduceat(features, offsets[:-1], dtype=np.float64)
            / np.diff(offsets)[:, None]
        )
        return (
            features,
            mean_features,
            1 / (1 + np.exp(-(mean_features @ self.output + self.output_bias))),
        )
