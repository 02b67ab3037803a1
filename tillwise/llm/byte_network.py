"""Byte-level convolutional classifier, based on Kim (2014) and Zhang et al. (2015).

The network applies a byte embedding, convolutions of several widths, global max pooling, ReLU and
a softmax output layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.adam import minimize

FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_PADDING_ID = 256
_WINDOWS_PER_PASS = 32
_WINDOWS_PER_STEP = 64
_MIN_EXAMPLE_BYTES = 8
_LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one padded column per start: ``length`` bytes plus the widest filter's lookahead."""
    positions = np.arange(length + max(FILTER_WIDTHS) - 1)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )


class ByteNetwork(NamedTuple):
    """Network weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each column from ``extract_windows``."""
        pooled = np.empty((windows.shape[1], len(self.filter_bias)), np.float32)
        for start in range(0, len(pooled), _WINDOWS_PER_PASS):
            chunk = slice(start, start + _WINDOWS_PER_PASS)
            pooled[chunk] = self._responses(self._patches(windows[:, chunk])).max(
                axis=0
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches = self._patches(windows)
        row_indices = np.arange(len(labels))
        feature_maps = self._responses(patches)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        argmax_patches = patches[feature_maps.argmax(axis=0), row_indices[:, None]]
        inputs = self.embedding.take(argmax_patches, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(argmax_patches.ravel(), grad, _PADDING_ID + 1)
            for grad in grad_inputs.T
        ]
        grad_filters = np.einsum("wf,wfi->if", grad_pooled, inputs) * (
            self.filters != 0
        )
        return ByteNetwork(
            embedding=np.column_stack(grad_embedding),
            filters=grad_filters,
            filter_bias=grad_pooled.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(
            windows, max(FILTER_WIDTHS), axis=0
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_network(
    num_classes: int, filters_per_width: int, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize a network with random weights."""
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_SIZE
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    weights = (
        rng.normal(size=(_PADDING_ID + 1, EMBEDDING_SIZE)) * 0.5,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(weight.astype(np.float32) for weight in weights))


def train_network(
    examples: Sequence[bytes],
    window_size: int,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network on one byte string per class, sampling classes uniformly.

    Windows are randomly truncated so that the model also learns short texts and text endings.
    """
    rng = np.random.default_rng(seed)
    network = init_network(len(examples), filters_per_width, rng)
    data = np.frombuffer(b"".join(examples), np.uint8)
    sizes = np.array(list(map(len, examples)))

    def compute_minibatch_gradients() -> ByteNetwork:
        labels = rng.integers(len(examples), size=_WINDOWS_PER_STEP)
        example_ends = sizes.cumsum()[labels]
        starts = example_ends - 1 - rng.integers(sizes[labels])
        ends = (
            starts
            + _MIN_EXAMPLE_BYTES
            + rng.integers(window_size * 3 // 2, size=len(labels))
        )
        windows = extract_windows(
            data, starts, np.minimum(ends, example_ends), window_size
        )
        return network.gradients(windows, labels)

    minimize(network, compute_minibatch_gradients, steps, _LEARNING_RATE)
    return network
