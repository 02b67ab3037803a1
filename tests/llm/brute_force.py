"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
import struct
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text: str | None, size: int = 5) -> Counter:
    return Counter(zip(*(words(text)[offset:] for offset in range(size))))


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())

    def compute_denominator(x_weight: int, y_weight: int) -> float:
        return sum(
            count * max(a / x_weight, b / y_weight)
            for (a, b), count in weight_pairs.items()
        )

    return sum(
        count / compute_denominator(*pair)
        for pair, count in weight_pairs.items()
        if all(pair)
    )


def near_duplicate_classes(records: list[tuple]) -> list[tuple]:
    """Return each record's id, cluster id and cluster size by comparing all pairs of texts."""
    bags = {text or "": shingles(text) for _, text in records}
    clusters = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        if not bags[a].keys().isdisjoint(bags[b].keys()):
            if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9:
                clusters.update(
                    dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
                )
    results = []
    for doc_id, text in records:
        ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") in clusters[text or ""]
        ]
        results.append((doc_id, min(set(ids) - {None}, default=None), len(ids)))
    return results


def decode_block(block: bytes, frequencies: list[int]) -> list[int]:
    """Decode an rANS block one token id at a time, following the codec's documented layout."""
    count, _, *states = struct.unpack_from("<2I4Q", block)
    stream = struct.iter_unpack("<I", block[40:])
    starts = [0, *accumulate(frequencies)]
    ids = []
    for index in range(count):
        quotient, slot = divmod(states[index % 4], starts[-1])
        ids.append(bisect_right(starts, slot) - 1)
        state = frequencies[ids[-1]] * quotient + slot - starts[ids[-1]]
        states[index % 4] = state if state >= 2**31 else state << 32 | next(stream)[0]
    return ids


def greedy_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    """Run greedy string tiling and return each tile's item offset, document offset and length."""
    item, doc, tiles = dict(enumerate(item)), dict(enumerate(doc)), []

    def match_at(i: int, j: int) -> tuple:
        length = 0
        while i + length in item and item[i + length] == doc.get(j + length):
            length += 1
        return -length, i, j

    while True:
        neg_length, i, j = min(
            (match_at(i, j) for i in item for j in doc), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        for offset in range(-neg_length):
            del item[i + offset], doc[j + offset]


def without_repeats(records: list[tuple], length: int) -> list[tuple]:
    """Remove repeated byte windows; return each record's id, size, removed spans and kept bytes."""
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(records, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for flag, run in groupby(range(len(text)), duplicate_mask.__getitem__)
            if flag
        ]
        deduplicated = bytes(
            byte for byte, flag in zip(text, duplicate_mask) if not flag
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple((run[0], run[-1] + 1) for run in runs),
                deduplicated,
            )
        )
    return results
