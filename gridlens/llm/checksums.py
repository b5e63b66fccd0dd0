"""CRC-32C checksums of many records at once, in numpy.

Records are sequences of 16-bit words. They are cut into lanes of equal length that
advance side by side; as the checksum is linear, the lanes of a record are then
joined by appending zeros to each and adding them up (exclusive or).
"""

from __future__ import annotations

import numpy as np

#: 16-bit words in a lane.
_LANE = 128


def _bytewise() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0x82F63B78), table >> 1)  # the Castagnoli polynomial, reflected
    return table


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What the lower and the upper half of a word turn into once the word has passed."""
    images = np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << np.uint32(16)
    one = _bytewise()
    for _ in range(4):
        images = tuple(one[x & 255] ^ x >> 8 for x in images)
    return images


_LOW, _HIGH = _tables()


def _pass(state: np.ndarray) -> np.ndarray:
    return _LOW[state & 0xFFFF] ^ _HIGH[state >> 16]


def _map(images: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The linear map that sends bit i to ``images[i]``."""
    out = np.zeros_like(state)
    for bit, image in enumerate(images):
        out ^= (state >> np.uint32(bit) & np.uint32(1)) * image
    return out


def _append_zeros(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    images, left = _HIGH[bits & 0xFFFF] ^ bits >> 16, words.copy()
    while left.any():
        state = np.where(left & 1, _map(images, state), state)
        images, left = _map(images, images), left >> 1
    return state


def crc32c(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Checksums of consecutive records of ``counts`` 16-bit words each (at least one)."""
    counts = np.asarray(counts, dtype=np.int64)
    lanes = -(-counts // _LANE)
    ends = np.cumsum(lanes)
    # Zeros in front of a record change nothing before the initial value is added.
    padded = np.zeros(int(lanes.sum()) * _LANE, dtype=np.uint16)
    padded[np.arange(len(words)) + np.repeat(ends * _LANE - np.cumsum(counts), counts)] = words
    state = np.zeros(int(lanes.sum()), dtype=np.uint32)
    for column in np.ascontiguousarray(padded.view(np.uint32).reshape(-1, _LANE // 2).T):
        state = _pass(state ^ column)
    after = np.repeat(ends, lanes) - 1 - np.arange(len(state))
    if len(counts):
        state = np.bitwise_xor.reduceat(_append_zeros(state, after * _LANE), ends - lanes)
    return ~(state ^ _append_zeros(np.full(len(counts), 0xFFFFFFFF, dtype=np.uint32), counts))


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated and shifted by a constant, so that a checksum of data that holds checksums stays useful."""
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(0xA282EAD8)
