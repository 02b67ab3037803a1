"""Minimizer anchors for grouping candidate byte windows, and suffix sorting for exact matching."""

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import LOW_BYTE_MASKS, uint64_windows, rolling_hashes

_WINDOWS_PER_STEP = 1 << 15


class Segments(NamedTuple):
    """Byte ranges, each covering the consecutive windows of one text that share an anchor.

    ``recurs`` flags ranges whose anchor occurs more than once, which may contain internal repeats.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, gram_size: int
) -> Segments:
    """Split texts so that every window of ``length`` bytes belongs to exactly one segment.

    A window's anchor is the minimum hash of its ``gram_size``-byte substrings. It depends only on
    content, so identical windows share an anchor at any position. Ranges are offsets into ``data``.
    """
    chunks = [Segments(*np.zeros((4, 0), np.int64), np.zeros(0, bool))]
    text_boundaries = np.concatenate([offsets, offsets - length + 1])
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        gram_hashes = rolling_hashes(
            data[base : base + _WINDOWS_PER_STEP + length - 1], gram_size
        )
        anchors = _sliding_minimum(gram_hashes, length - gram_size + 1)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[np.clip(text_boundaries - base, 0, len(anchors))] = True
        boundaries = np.flatnonzero(is_boundary)
        recurring_positions = np.flatnonzero(
            (gram_hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        recurs = np.diff(np.searchsorted(recurring_positions, boundaries)) > 0
        starts, ends = base + boundaries[:-1], base + boundaries[1:] + length - 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        segments = Segments(
            text_indices, starts, ends, anchors[boundaries[:-1]].view(np.int64), recurs
        )
        chunks.append(
            Segments(*(field[ends <= offsets[text_indices + 1]] for field in segments))
        )
    return Segments(*map(np.concatenate, zip(*chunks)))


def bucket_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and bucket id of each ``length``-byte window within a text.

    Identical windows share a bucket id. Uses bucket-pointer refinement (Schürmann and Stoye
    2007), stopped at depth ``length``. Suffixes are bucketed by their first eight bytes, and each
    points to its bucket's first slot in the suffix array. A bucket is refined by sorting on the
    pointers of the suffixes a fixed offset ahead. The updated pointers become the next sort keys,
    so the depth doubles on each iteration. Singleton buckets need no further refinement.
    """
    suffix_lengths = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    depth, algorithm = min(8, length), "quicksort"
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    keys = uint64_windows(data)[suffixes] & LOW_BYTE_MASKS[depth]
    slots = np.arange(len(suffixes), dtype=np.int32)
    pointers = np.zeros(len(data), np.int32)
    while True:
        order = np.argsort(keys, kind=algorithm)
        suffixes = suffixes.take(order)
        keys = keys.take(order)
        is_head = np.ones(len(keys) + 1, bool)
        is_head[1:-1] = keys[1:] != keys[:-1]
        buckets = np.maximum.accumulate(slots * is_head[:-1])
        pointers[suffixes] = buckets
        if depth == length:
            window_starts = np.flatnonzero(suffix_lengths >= length)
            return window_starts, pointers[window_starts]
        # The keys are nearly sorted after the first pass, which favors merge sort.
        offset = min(depth, length - depth)
        algorithm = "stable"
        depth += offset
        tied = np.flatnonzero(
            ~(is_head[:-1] & is_head[1:]) & (suffix_lengths.take(suffixes) >= depth)
        )
        suffixes = suffixes.take(tied)
        slots = slots.take(tied)
        keys = buckets.take(tied).astype(np.int64) << 32 | pointers.take(
            suffixes + offset
        )


def merge_consecutive_windows(
    window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of consecutive windows, given their sorted starts."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = np.diff(window_starts) > 1
    return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + length
