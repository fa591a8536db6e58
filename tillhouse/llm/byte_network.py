"""A small convolutional network over fixed-length byte windows (based on Kim, 2014).

The network embeds the bytes, applies convolution filters of several widths, max-pools each filter's
activations, and computes class probabilities with a softmax layer.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding id for window positions past the end of the text.
PADDING = 256
WINDOW = 128
FILTER_WIDTHS = (2, 3, 5)
SPAN = max(FILTER_WIDTHS)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_WINDOWS = 16


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of ``WINDOW`` byte ids."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array, in field order."""
        patches = self._patches(windows)
        activations = self._responses(patches)
        pooled = activations.max(axis=0)
        rows = np.arange(len(windows))
        hidden, d_logits = self._classify(pooled)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_hidden = (d_logits @ self.output.T) * (hidden > 0)

        # Max pooling propagates the gradient only to the patch with each filter's highest activation.
        max_positions = (activations == pooled).argmax(axis=0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], d_hidden)
            * _filter_mask()
        )
        byte_ids = windows[
            rows[:, None, None], max_positions[:, :, None] + np.arange(SPAN)
        ].astype(np.int64)
        flat_indices = byte_ids[..., None] * _EMBEDDING_SIZE + np.arange(
            _EMBEDDING_SIZE
        )
        d_embedding = np.bincount(
            flat_indices.ravel(),
            (d_hidden[:, :, None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        d_embedding = d_embedding.reshape(self.embedding.shape)
        d_embedding[PADDING] = 0
        return [
            d_embedding,
            d_filters,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of every ``SPAN`` consecutive bytes, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, SPAN * _EMBEDDING_SIZE, axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = np.einsum("wf,fc->wc", hidden, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a padded window for each byte range of ``data``."""
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[starts].astype(
        np.int16
    )
    windows[np.arange(WINDOW) >= lengths[:, None]] = PADDING
    return windows


def train_network(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
    batch_size: int = 32,
) -> ByteNetwork:
    """Train a classifier with Adam on windows of random position and length sampled from the texts in ``data``."""
    rng = np.random.default_rng(seed)
    network = init_network(int(labels.max()) + 1, rng)
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, num_steps + 1):
        text_ids = rng.integers(len(labels), size=batch_size)
        lengths = np.minimum(
            rng.integers(2 * SPAN, 2 * WINDOW, size=batch_size),
            np.minimum(sizes[text_ids], WINDOW),
        )
        starts = offsets[text_ids] + rng.integers(sizes[text_ids] - lengths + 1)
        gradients = network.gradients(
            extract_windows(data, starts, lengths), labels[text_ids]
        )
        learning_rate = (
            0.02
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_mask()
    embedding = rng.normal(0, 0.5, (PADDING + 1, _EMBEDDING_SIZE))
    embedding[PADDING] = 0
    filters = rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0))
    output = rng.normal(0, 0.1, (mask.shape[1], num_classes))
    weights = (
        embedding,
        filters,
        np.zeros(mask.shape[1]),
        output,
        np.zeros(num_classes),
    )
    return ByteNetwork(*(weight.astype(np.float32) for weight in weights))


def _filter_mask() -> np.ndarray:
    byte_positions = np.arange(SPAN * _EMBEDDING_SIZE) // _EMBEDDING_SIZE
    return byte_positions[:, None] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
