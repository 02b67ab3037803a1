"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), on hashed words."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import rolling_hashes


class UnmarkedWords(NamedTuple):
    """Words not yet covered by a tile, with their positions in the text in ascending order."""

    words: np.ndarray
    places: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every contiguous run of ``length`` words."""
        hashes = rolling_hashes(self.words, length)
        starts = np.flatnonzero(
            self.places[length - 1 :] - self.places[: len(hashes)] < length
        )
        return hashes[starts], starts


class Tile(NamedTuple):
    """A run of words shared by an item and a document, with zero-based start positions."""

    item_word: int
    doc_word: int
    length: int


def _longest_match_length(
    item: UnmarkedWords, doc: UnmarkedWords, min_length: int, max_length: int
) -> int:
    """Return the longest match length in the given range, or ``min_length - 1`` if none exists."""

    def has_no_match(length: int) -> bool:
        return not np.isin(item.windows(length)[0], doc.windows(length)[0]).any()

    return (
        min_length
        - 1
        + bisect_left(range(min_length, max_length + 1), True, key=has_no_match)
    )


def find_greedy_tiles(
    item: UnmarkedWords, doc: UnmarkedWords, min_match: int
) -> list[Tile]:
    """Greedily select non-overlapping common runs of words, longest first, then leftmost first."""
    tiles = []
    length = min(len(item.words), len(doc.words)) + 1
    while (
        length := _longest_match_length(item, doc, min_match, length - 1)
    ) >= min_match:
        doc_starts_by_hash = {}
        for window_hash, start in reversed(list(zip(*doc.windows(length)))):
            doc_starts_by_hash.setdefault(window_hash, []).append(start)
        item_unmarked = np.ones(len(item.words), bool)
        doc_unmarked = np.ones(len(doc.words), bool)
        for window_hash, start in zip(*item.windows(length)):
            item_slice = slice(start, start + length)
            while item_unmarked[start] and doc_starts_by_hash.get(window_hash):
                doc_slice = slice(
                    doc_start := doc_starts_by_hash[window_hash].pop(),
                    doc_start + length,
                )
                if doc_unmarked[doc_slice].all() and np.array_equal(
                    item.words[item_slice], doc.words[doc_slice]
                ):
                    item_unmarked[item_slice] = doc_unmarked[doc_slice] = False
                    tiles.append(
                        Tile(
                            int(item.places[start]), int(doc.places[doc_start]), length
                        )
                    )
        item = UnmarkedWords(item.words[item_unmarked], item.places[item_unmarked])
        doc = UnmarkedWords(doc.words[doc_unmarked], doc.places[doc_unmarked])
    return tiles
