"""XXH64, so that a task can break a tie exactly as the column function ``xxhash64`` does."""

import struct

_MASK = (1 << 64) - 1
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42


def _rotate_left(value: int, bits: int) -> int:
    value &= _MASK
    return (value << bits | value >> 64 - bits) & _MASK


def _xxh64_round(state: int, lane: int) -> int:
    return _rotate_left(state + lane * _P2, 31) * _P1 & _MASK


def _xxh64(data: bytes, seed: int) -> int:
    state, size = seed + _P5, len(data)
    if size >= 32:
        lanes = [seed + _P1 + _P2, seed + _P2, seed, seed - _P1]
        for stripe in struct.iter_unpack("<4Q", data[: size & ~31]):
            lanes = list(map(_xxh64_round, lanes, stripe))
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(0, lane)) * _P1 + _P4
    state += size
    for [lane] in struct.iter_unpack("<Q", data[size & ~31 : size & ~7]):
        state = _rotate_left(state ^ _xxh64_round(0, lane), 27) * _P1 + _P4
    for [lane] in struct.iter_unpack("<I", data[size & ~7 : size & ~3]):
        state = _rotate_left(state ^ lane * _P1, 23) * _P2 + _P3
    for byte in data[size & ~3 :]:
        state = _rotate_left(state ^ byte * _P5, 11) * _P1
    for bits, factor in (33, _P2), (29, _P3), (32, 1):
        state &= _MASK
        state = (state ^ state >> bits) * factor
    return state


def xxhash64(*values: bytes) -> int:
    """The signed hash of several values: numbers in little-endian order, and text as UTF-8."""
    state = _SEED
    for value in values:
        state = _xxh64(value, state)
    return state - (state >> 63 << 64)
