"""A small convolutional classifier for byte windows (Kim 2014; Zhang, Zhao and LeCun 2015).

The model consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW = 128
FILTER_WIDTHS = (1, 2, 3, 4)
# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_STEP = 64


class ByteNetwork(NamedTuple):
    """Model weights. Narrow filters are zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each row of ``WINDOW`` bytes."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        # Process small batches so that the activations fit in the CPU cache.
        for start in range(0, len(windows), 16):
            _, activations = self._convolve(windows[start : start + 16])
            activations.max(axis=0, out=pooled[start : start + 16])
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte spans and filter activations, indexed by position and window."""
        spans = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(spans, axis=0).reshape(-1, len(self.filters))
        return spans, (patches @ self.filters).reshape(len(spans), len(windows), -1)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean cross-entropy gradient, which flows only through each filter's argmax."""
        spans, activations = self._convolve(windows)
        row_indices = np.arange(len(windows))
        max_spans = spans[activations.argmax(axis=0), row_indices[:, None]]
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(features @ self.output + self.output_bias)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        patches = self.embedding.take(max_spans, axis=0).reshape(*features.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            max_spans.size, -1
        )
        grad_embedding = [
            np.bincount(max_spans.ravel(), column, 256) for column in grad_patches.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * _build_filter_mask(),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    filter_sizes = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_SIZE
    return np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None] < filter_sizes


def train(
    windows: np.ndarray, labels: np.ndarray, num_steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced mini-batches. Labels are the integers 0, 1, ...

    A quarter of the windows are randomly truncated so that the model generalizes to short texts.
    """
    rng = np.random.default_rng(seed)
    mask = _build_filter_mask()
    class_counts = np.bincount(labels)
    initial_weights = [
        rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        np.zeros((mask.shape[1], len(class_counts))),
        np.zeros(len(class_counts)),
    ]
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    batches = rng.choice(
        len(labels),
        (num_steps, _WINDOWS_PER_STEP),
        p=1 / class_counts[labels] / len(class_counts),
    )
    for step, batch_indices in enumerate(batches, 1):
        lengths = rng.integers(_MAX_FILTER_WIDTH, 4 * WINDOW, (_WINDOWS_PER_STEP, 1))
        truncated = np.where(
            np.arange(WINDOW) < lengths, windows[batch_indices], np.uint8(PADDING_BYTE)
        )
        grads = network.gradient(truncated, labels[batch_indices])
        learning_rate = (
            0.02
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
