"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Size of an encoder's piece cache. It keeps the first pieces seen, which tend to be the most common.
KNOWN_PIECES = 700_000

_PIECES_PER_CALL = 256

# Punctuation to split before. Excludes the brackets and pipes used in special tokens.
_PUNCTUATION = '.,;:!?"#$%&*)'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which a byte-level tokenizer splits regardless of context.

    Splits occur before a space or newline that follows a visible character, and before punctuation
    that follows a Latin-1 letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data[2:])) + 2
    prev_lower = data[punct_positions - 1] | 0x20
    is_accented = (data[punct_positions - 2] == 0xC3) & (prev_lower != "÷".encode()[1])
    is_boundary[punct_positions] = (prev_lower >= ord("a")) & (
        prev_lower <= ord("z")
    ) | is_accented
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_presplitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            set(added_token["content"]) & set(f" \n{_PUNCTUATION}")
            or any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
            for added_token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Most words in a corpus are repeats. With a byte-level tokenizer, texts are therefore pre-split
    at the tokenizer's own boundaries, and each distinct piece is encoded once and cached.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _supports_presplitting(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
        self.pieces = pa.array([], pa.binary())
        self.ids = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flat token ids and per-text offsets for each column of texts."""
        return self._by_piece(columns) if self.by_piece else map(self._whole, columns)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, lengths_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )

    def _by_piece(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.pieces, self.offsets = (
            self.pieces[:KNOWN_PIECES],
            self.offsets[: KNOWN_PIECES + 1],
        )
        self.ids = self.ids[: self.offsets[-1]]
        pieces = [self.pieces]
        offsets_by_column = []
        cursor = len(self.pieces)
        for data, offsets in map(flat_bytes, columns):
            boundaries = _cuts(data, offsets)
            pieces.append(binary_array(data, boundaries))
            offsets_by_column.append(np.searchsorted(boundaries, offsets))
        # Arrow's default pool would retain the memory freed by every hash table resize.
        pool = pa.system_memory_pool()
        chunks = pc.dictionary_encode(pa.chunked_array(pieces), memory_pool=pool).chunks
        dictionary_indices = pa.chunked_array(
            [chunk.indices for chunk in chunks], pa.int32()
        )
        pieces.clear()
        if chunks:
            self._learn(chunks[-1].dictionary)
        for text_offsets in offsets_by_column:
            piece_indices = (
                dictionary_indices.slice(cursor, text_offsets[-1])
                .to_numpy()
                .astype(np.intp)
            )
            starts = self.offsets.take(piece_indices)
            lengths = self.offsets.take(piece_indices + 1) - starts
            yield self.ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(
                lengths
            )[text_offsets]
            cursor += text_offsets[-1]

    def _learn(self, pieces: pa.Array) -> None:
        new_pieces = pieces[len(self.pieces) :].cast(pa.string())
        batches = (
            new_pieces[i : i + _PIECES_PER_CALL]
            for i in range(0, len(new_pieces), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._piece_ids, batches)), np.int32)
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), flat_bytes(new_pieces)[1][1:]
        )
        self.offsets = np.append(self.offsets, len(self.ids) + ends)
        self.pieces, self.ids = pieces, np.append(self.ids, ids)

    def _piece_ids(self, pieces: pa.Array) -> list[int]:
        [encoding] = self.tokenizer.encode_batch_fast(
            [pieces.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids
