"""Words and rolling hashes of whole Arrow text columns, as numpy arrays.

Texts are handled half a megabyte at a time, straight from Arrow's buffers.
A string's hash is a polynomial over random 64-bit numbers, one per byte value,
so the hash of any substring is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BASE = 0x9E3779B97F4A7C15 & ~7 | 3  # odd, so that it has an inverse modulo 2**64; 3 modulo 8 mixes best
_INVERSE = pow(_BASE, -1, 1 << 64)
PART_BYTES = 1 << 19


def bound_batches(spark: SparkSession) -> None:
    """Makes Spark hand texts to Python some megabytes at a time, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)


def byte_values(lower: bool) -> np.ndarray:
    """A random number for each byte value; with ``lower`` A-Z count as a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


#: Bytes that belong to words: all but ASCII white space, or only letters, digits and non-ASCII.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PART_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * PART_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Part:
    """Consecutive rows of a text column: UTF-8 bytes and where each text starts and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def prefix_hashes(self, values: np.ndarray) -> np.ndarray:
        """Sums before each byte; see :func:`hashes`."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * powers(_BASE, len(self.data)), out=sums[1:])
        return sums

    def words(self, letters: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each text where its words begin in that array (with the end)."""
        inside = letters[self.data]
        before = np.zeros(len(inside) + 1, dtype=bool)
        before[1:] = inside
        cut = before.copy()
        cut[self.offsets] = False  # words end with their text
        starts = np.flatnonzero(inside & ~cut[:-1])
        after = np.append(inside, False)
        after[self.offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return hashes(self.prefix_hashes(values), starts, ends), np.searchsorted(starts, self.offsets)


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of substrings from prefix sums."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[Part]:
    """Splits a text column into runs of rows of about ``part_bytes``; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    _, places, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(places, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + part_bytes, side="right")) - 1)
        yield Part(first, whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k:n + k])
    return out


def unmix(x: np.ndarray) -> np.ndarray:
    """The number that :func:`mix` was given."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(32))) * back
    x = (x ^ (x >> np.uint64(32))) * back
    return x ^ (x >> np.uint64(32))
