"""Probability Jaccard similarity of weighted shingles: signatures, upper bounds and exact values.

The similarity follows Moulton and Jiang (2018), and signatures use ProbMinHash (Ertl 2020). For
texts without repeated shingles, it equals the standard Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import GOLDEN_RATIO, mix64, offsets_to_parent_indices
from tillwise.llm.words import hash_ngrams, hash_words

_MATRIX_CELLS = 1 << 20


class ShingleBags(NamedTuple):
    """Sorted distinct shingles and their occurrence counts for each text in a batch."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.shingles[text_slice], self.weights[text_slice]


def build_weighted_shingles(texts: pa.Array, words: int) -> ShingleBags:
    """Build each text's word n-grams of length ``words``, weighted by their count in that text."""
    shingles, offsets = hash_ngrams(*hash_words(texts), words)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: ShingleBags, num_registers: int) -> np.ndarray:
    """Compute one signature per text. Registers collide with probability equal to the similarity.

    Each shingle has an independent Poisson process with its weight as the rate, and each arrival
    goes to a random register. A register keeps its earliest arrival, and a shingle stops once its
    time exceeds that of every register of its text. This takes O(n + m log m) draws, not O(nm).
    """
    shingles = bags.shingles
    weights = bags.weights
    text_indices = offsets_to_parent_indices(bags.offsets)
    min_times = np.full((len(bags.offsets) - 1) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draw_indices = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        random_bits = mix64(shingles + draw_indices[:, None] * GOLDEN_RATIO)
        interarrival_times = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        arrival_times = last_times + interarrival_times.cumsum(axis=0) / weights
        register_indices = text_indices * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[register_indices])
        signatures[register_indices.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = arrival_times[-1, active]
        num_draws = num_draws + len(draw_indices)
    return signatures.reshape(-1, num_registers)


def compute_similarity_upper_bounds(bags: ShingleBags) -> np.ndarray:
    """Return a matrix of similarity upper bounds, exact for texts without repeated shingles.

    If shared shingles make up shares p and q of two texts' weight, the bound is pq / (p + q - pq).
    """
    num_texts = len(bags.offsets) - 1
    text_indices = offsets_to_parent_indices(bags.offsets)
    _, shingle_ids, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[shared_indices]]
    chunk_width = int(
        np.clip((doc_freqs > 1).sum(), 1, max(_MATRIX_CELLS // num_texts, 1))
    )
    shares = np.zeros((num_texts, num_texts))
    for chunk in np.unique(columns // chunk_width):
        in_chunk = columns // chunk_width == chunk
        matrix = np.zeros((num_texts, chunk_width))
        matrix[
            text_indices[shared_indices[in_chunk]], columns[in_chunk] % chunk_width
        ] = bags.weights[shared_indices[in_chunk]]
        shares += matrix @ np.sign(matrix).T
    shares /= np.maximum(np.bincount(text_indices, bags.weights, num_texts), 1)[:, None]
    product = shares * shares.T
    return np.divide(
        product,
        shares + shares.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )


def compute_probability_jaccard(bags: ShingleBags, a: int, b: int) -> float:
    """Compute two texts' exact probability Jaccard similarity by sorting weight ratios once."""
    (shingles_a, weights_a), (shingles_b, weights_b) = bags.of(a), bags.of(b)
    _, indices_a, indices_b = np.intersect1d(
        shingles_a, shingles_b, assume_unique=True, return_indices=True
    )
    order = np.argsort(weights_a[indices_a] / weights_b[indices_b])
    x = weights_a[indices_a[order]]
    y = weights_b[indices_b[order]]
    x_suffix_sum = weights_a.sum() - x.cumsum()
    y_prefix_sum = weights_b.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
