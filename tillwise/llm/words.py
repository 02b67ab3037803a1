"""Compute 64-bit hashes of the words and word n-grams in a batch of texts.

A word is a lowercased run of letters and digits. ASCII and Latin-1 punctuation and the general
and CJK punctuation blocks separate words; every other non-ASCII character counts as a letter.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    LOW_BYTE_MASKS,
    uint64_windows,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_WORD_BYTE.take(data)
    latin1_punct = np.flatnonzero(data == 0xC2)
    three_byte_punct = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                three_byte_punct,
                three_byte_punct + 1,
                three_byte_punct + 2,
            ]
        )
    ] = False
    return mask


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and per-text offsets."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    data, offsets = flat_bytes(pc.utf8_lower(terminated_texts))
    boundaries = np.flatnonzero(np.diff(_word_byte_mask(data), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    windows = uint64_windows(data)
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    bytes_hashed = 8
    while len(pending):
        chunk = windows[starts[pending] + bytes_hashed] & LOW_BYTE_MASKS.take(
            lengths[pending] - bytes_hashed, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        bytes_hashed += 8
        pending = pending[lengths[pending] > bytes_hashed]
    return hashes, np.searchsorted(starts, offsets)


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return rolling_hashes(words, n)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)
