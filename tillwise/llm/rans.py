"""Static range asymmetric numeral system (rANS) coding (Duda 2013) for blocks of token ids.

A block holds up to ``BLOCK_TOKENS`` ids, interleaved across ``LANES`` coders that share one stream
(Giesen 2014). It is a sequence of little-endian 32-bit words:

    number of ids | CRC-32 of the ids | checkpoint: each lane's 64-bit state | stream

Each block can be decoded independently given the frequency table. Encoding and decoding are
vectorized across blocks.
"""

import zlib
from collections.abc import Iterator

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_TOKENS = 2048
LANES = 4
PRECISION = 20

_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31
_HEADER_WORDS = 2 + 2 * LANES
_BLOCKS_PER_BATCH = 512


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION``. Positive counts stay positive."""
    is_present = counts > 0
    if is_present.sum() > _TOTAL_FREQUENCY:
        raise ValueError(
            f"a frequency table holds at most {_TOTAL_FREQUENCY} different ids"
        )
    frequencies = (
        counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - is_present.sum())
    ).astype(np.int64) + is_present
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    blocks = (ids[start:end].astype("<u4") for start, end in zip(offsets, offsets[1:]))
    return np.fromiter(map(zlib.crc32, blocks), np.uint32)


def _group_blocks_by_length(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch blocks of similar length, yielding their indices and a mask of non-padding entries."""
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(order), _BLOCKS_PER_BATCH):
        group = order[start : start + _BLOCKS_PER_BATCH]
        width = -(-lengths[group[-1]] // LANES) * LANES
        yield group, np.arange(width) < lengths[group, None]


def _to_step_major(rows: np.ndarray) -> np.ndarray:
    return (
        rows.reshape(len(rows), -1, LANES).swapaxes(0, 1).reshape(-1, len(rows) * LANES)
    )


def _to_block_major(steps: np.ndarray) -> np.ndarray:
    return (
        steps.reshape(len(steps), -1, LANES)
        .swapaxes(0, 1)
        .reshape(-1, len(steps) * LANES)
    )


class RansCodec:
    """Encodes and decodes blocks using a single frequency table."""

    def __init__(self, frequencies: np.ndarray):
        # Pad short blocks with an extra symbol of probability 1, which leaves the state unchanged.
        self.padding = len(frequencies)
        self.frequencies = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
        self.starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self.symbols = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Encode ``ids`` as one block per pair of consecutive ``offsets``."""
        lengths = np.diff(offsets)
        checksums = _compute_checksums(ids, offsets)
        blocks = [b""] * len(lengths)
        for group, token_mask in _group_blocks_by_length(lengths):
            rows = np.full(token_mask.shape, self.padding, np.int32)
            rows[token_mask] = ids[concat_ranges(offsets[group], lengths[group])]
            states, words, emitted = self._encode_steps(_to_step_major(rows))
            checkpoints = states.view("<u4").reshape(len(group), -1)
            headers = np.column_stack(
                [lengths[group], checksums[group], checkpoints]
            ).astype("<u4")
            for block_index, header, stream, emit_mask in zip(
                group, headers, words, emitted
            ):
                blocks[block_index] = (
                    header.tobytes() + stream.compress(emit_mask).tobytes()
                )
        return blocks

    def _encode_steps(
        self, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        states = np.full(steps.shape[1], _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(steps.shape, "<u4")
        emitted = np.empty(steps.shape, bool)
        for step in reversed(range(len(steps))):
            symbols = steps[step].astype(np.intp)
            frequencies = self.frequencies.take(symbols)
            words[step], emitted[step] = (
                states,
                states >> (63 - PRECISION) >= frequencies,
            )
            states >>= emitted[step].astype(np.uint64) << 5
            states += states // frequencies * (
                _TOTAL_FREQUENCY - frequencies
            ) + self.starts.take(symbols)
        return states, _to_block_major(words), _to_block_major(emitted)

    def decode(
        self, data: np.ndarray, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the blocks delimited by ``byte_offsets`` into flat ids and per-block offsets.

        Raises ``ValueError`` if a block is corrupt.
        """
        if (byte_offsets % 4).any() or (
            np.diff(byte_offsets) < 4 * _HEADER_WORDS
        ).any():
            raise ValueError("a token block is cut short")
        words = data.view("<u4")
        block_starts = byte_offsets[:-1] // 4
        headers = words[block_starts[:, None] + np.arange(_HEADER_WORDS)]
        lengths = headers[:, 0].astype(np.int64)
        if ((lengths < 1) | (lengths > BLOCK_TOKENS)).any():
            raise ValueError("a token block has an impossible length")
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], "<u4")
        for group, token_mask in _group_blocks_by_length(lengths):
            states = headers[group, 2:].ravel().view("<u8")
            cursors = block_starts[group] + _HEADER_WORDS
            steps = self._decode_steps(
                states, words, cursors, _to_step_major(~token_mask)
            )
            ids[concat_ranges(offsets[group], lengths[group])] = _to_block_major(steps)[
                token_mask
            ]
        if (_compute_checksums(ids, offsets) != headers[:, 1]).any():
            raise ValueError("a token block fails its checksum")
        return ids, offsets

    def _decode_steps(
        self,
        states: np.ndarray,
        words: np.ndarray,
        cursors: np.ndarray,
        padding_mask: np.ndarray,
    ) -> np.ndarray:
        steps = np.empty(padding_mask.shape, np.int32)
        for step in range(len(steps)):
            slots = states & (_TOTAL_FREQUENCY - 1)
            steps[step] = self.symbols.take(slots.view(np.int64))
            symbols = np.where(padding_mask[step], np.intp(self.padding), steps[step])
            states = self.frequencies.take(symbols) * (states >> PRECISION)
            states += slots - self.starts.take(symbols)
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            words_read = np.bincount(renorm_lanes // LANES, minlength=len(cursors))
            positions = (cursors + words_read - words_read.cumsum())[
                renorm_lanes // LANES
            ] + np.arange(len(renorm_lanes))
            states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
                positions, mode="clip"
            )
            cursors = cursors + words_read
        return steps
