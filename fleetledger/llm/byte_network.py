"""A small byte-level convolutional neural network, implemented in NumPy.

Each text is split into overlapping chunks so that every ``WIDTH``-byte window fits entirely in one chunk.
Learned filters are convolved with each chunk's byte embeddings and max-pooled. A hidden layer combines
three aggregates over the chunks: the mean captures properties of the whole text, the maximum captures
patterns that occur anywhere in it, and the *repeat rate* (how often a filter's peak response occurs twice
in one chunk) captures repetitive text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetledger.llm.batches import counts_to_offsets, ragged_indices

WIDTH, STRIDE = 8, 128
_EMBEDDING, _FILTERS, _HIDDEN = 8, 16, 32

# Precision of the Gaussian prior on each weight (L2 regularisation). Prevents overfitting on small training sets.
_PRIOR_PRECISION = 0.3

# Responses to identical bytes differ only by floating-point error.
_REPEAT_TOLERANCE = 1e-5
# Filter responses grow during training, but repeat rates are bounded. Without this scale factor, the prior
# would favour memorising the repeated words.
_REPEAT_SATURATION = 8.0

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Number of chunks convolved at a time, chosen so that their windows fit in the CPU cache.
_BLOCK_SIZE = 24


class Chunks(NamedTuple):
    """Fixed-size byte chunks of a batch of texts, one per row of ``data``.

    ``texts`` holds each chunk's text index, ``shares`` the fraction of that text it covers, and
    ``firsts`` the index of each text's first chunk.
    """

    data: np.ndarray
    texts: np.ndarray
    shares: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Chunks:
        lengths = np.array([max(len(text), 1) for text in texts])
        chunk_counts = -(-lengths // STRIDE)
        padded_lengths = chunk_counts * STRIDE + WIDTH - 1
        padded = np.frombuffer(
            b"".join(map(bytes.ljust, texts, padded_lengths, [_PADDING] * len(texts))),
            np.uint8,
        )
        rows, positions = ragged_indices(chunk_counts)
        data = sliding_window_view(padded, STRIDE + WIDTH - 1)[
            counts_to_offsets(padded_lengths)[rows] + positions * STRIDE
        ]
        fractions = (
            np.minimum(lengths[rows] - positions * STRIDE, STRIDE) / lengths[rows]
        )
        return cls(data, rows, fractions[:, None], counts_to_offsets(chunk_counts)[:-1])


class _Activations(NamedTuple):
    peaks: np.ndarray
    pooled: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    probabilities: np.ndarray


class ByteNetwork(NamedTuple):
    """The network's weights, about 25 kB in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network that predicts 0.5 for every text."""
        return cls(
            rng.normal(0, 0.3, (256, _EMBEDDING)).astype(np.float32),
            rng.normal(0, 0.12, (_FILTERS, WIDTH, _EMBEDDING)).astype(np.float32),
            rng.normal(0, 0.25, (3 * _FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.zeros(1),
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return self._forward(Chunks.of(texts)).probabilities

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        chunks = Chunks.of(texts)
        activations = self._forward(chunks)
        d_logits = (activations.probabilities - labels) / len(texts)
        d_hidden = np.outer(d_logits, self.output_weights) * (1 - activations.hidden**2)
        # Repeat rates are based on counts, so their gradient with respect to the filters is zero.
        d_means, d_maxima, _ = np.hsplit(d_hidden @ self.hidden_weights.T, 3)
        is_max = (
            activations.pooled
            == activations.features[chunks.texts, _FILTERS : 2 * _FILTERS]
        )
        d_maxima /= np.add.reduceat(is_max, chunks.firsts, dtype=np.int64)
        d_pooled = (
            d_means[chunks.texts] * chunks.shares + d_maxima[chunks.texts] * is_max
        )

        # Only the bytes in a filter's peak window contribute. Accumulate by filter, window position and byte value.
        peak_windows = sliding_window_view(chunks.data, WIDTH, axis=1)[
            np.arange(len(d_pooled))[:, None], activations.peaks
        ]
        bins = np.arange(_FILTERS * WIDTH).reshape(_FILTERS, WIDTH) * 256 + peak_windows
        d_bins = np.bincount(
            bins.ravel(), np.repeat(d_pooled, WIDTH), _FILTERS * WIDTH * 256
        ).reshape(-1, 256)
        return ByteNetwork(
            d_bins.T @ self.filters.reshape(-1, _EMBEDDING),
            (d_bins @ self.embedding).reshape(self.filters.shape),
            activations.features.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, chunks: Chunks) -> _Activations:
        peaks, pooled, is_repeated = (
            np.empty((len(chunks.data), _FILTERS), dtype)
            for dtype in (np.int16, np.float32, bool)
        )
        for start in range(0, len(chunks.data), _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            embedded = self.embedding.take(chunks.data[block], axis=0)
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), WIDTH * _EMBEDDING, axis=1
            )
            responses = (
                self.filters.reshape(_FILTERS, -1)
                @ np.concatenate(windows[:, ::_EMBEDDING]).T
            )
            responses = responses.reshape(_FILTERS, -1, STRIDE)
            max_indices = responses.argmax(axis=2, keepdims=True)
            peaks[block], pooled[block] = (
                max_indices[..., 0].T,
                np.take_along_axis(responses, max_indices, axis=2)[..., 0].T,
            )
            np.put_along_axis(responses, max_indices, -np.inf, axis=2)
            is_repeated[block] = (
                pooled[block] - responses.max(axis=2).T < _REPEAT_TOLERANCE
            )

        means = np.add.reduceat(pooled * chunks.shares, chunks.firsts)
        maxima = np.maximum.reduceat(pooled, chunks.firsts)
        repeat_rates = (
            np.add.reduceat(is_repeated * chunks.shares, chunks.firsts)
            * _REPEAT_SATURATION
        )
        features = np.hstack((means, maxima, repeat_rates))
        hidden = np.tanh(features @ self.hidden_weights + self.hidden_bias)
        logits = hidden @ self.output_weights + self.output_bias
        return _Activations(
            peaks, pooled, features, hidden, (1 + np.tanh(logits / 2)) / 2
        )


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on random mini-batches, using linear learning rate decay.

    Returns the untrained network if ``texts`` is empty.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1 if texts else 0):
        batch_indices = rng.integers(len(texts), size=batch_size)
        gradients = network.gradient(
            [texts[row] for row in batch_indices], labels[batch_indices]
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments, strict=True
        ):
            grad += _PRIOR_PRECISION / len(texts) * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (1 - step / (steps + 1)) * update
    return network
