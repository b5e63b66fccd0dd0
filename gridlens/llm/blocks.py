"""Shuffles long columns of hashes as compact blocks instead of single rows.

Tasks sort their entries into numbered buckets and send each bucket's columns as
one row of packed arrays; the task that owns a bucket gets the blocks of all
others. Hashing spreads entries evenly, so a bucket's size follows from the number
of buckets, which callers derive from the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries that a task holds before it sends them off.
FLUSH = 1_000_000


def bucket_bits(docs: DataFrame, text: str = "text", bytes_per_bucket: int = 16 << 20) -> int:
    """Bits of bucket numbers so that each bucket stands for at most ``bytes_per_bucket`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(4, int(total // bytes_per_bucket).bit_length())


def shuffle_blocks(rows: DataFrame, produce: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]],
                   combine: Callable[..., tuple[np.ndarray, ...]], dtypes: list[str], bits: int) -> DataFrame:
    """Blocks of what ``produce`` yields, dealt out by the top ``bits`` of its first column.

    ``produce`` turns the task's batches into tuples of equally long arrays of the
    given ``dtypes``, 64-bit hashes first. ``combine`` may merge equal entries of a
    task before they are sent.
    """
    names = [f"c{i}" for i in range(len(dtypes))]

    def pack(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = combine(*[np.concatenate(c) for c in zip(*chunks, strict=True)])
        bucket = columns[0] >> np.uint64(64 - bits)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        packed = [[c[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                  for c in (c[order].astype(t, copy=False) for c, t in zip(columns, dtypes, strict=True))]
        return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *[pa.array(p, pa.binary()) for p in packed]],
                                          names=["bucket", *names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, held = [], 0
        for chunk in produce(batches):
            chunks.append(chunk)
            held += len(chunk[0])
            if held >= FLUSH:
                yield pack(chunks)
                chunks, held = [], 0
        if held:
            yield pack(chunks)

    schema = "bucket int, " + ", ".join(f"{n} binary" for n in names)
    return rows.mapInArrow(run, schema).repartitionById(1 << bits, F.col("bucket"))


def gather(batches: Iterable[pa.RecordBatch], dtypes: list[str]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The buckets of a task with their columns put together again."""
    held: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        columns = [[np.frombuffer(v.as_buffer(), dtype=t) for v in batch.column(i + 1)] for i, t in enumerate(dtypes)]
        for k, bucket in enumerate(batch.column(0).to_pylist()):
            held.setdefault(bucket, [[] for _ in dtypes])
            for mine, column in zip(held[bucket], columns, strict=True):
                mine.append(column[k])
    for bucket in sorted(held):
        yield bucket, [np.concatenate(c) for c in held.pop(bucket)]


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order with the sums of the other columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return keys[starts], *[np.add.reduceat(c[order], starts, dtype=np.int64) if len(starts) else c[:0] for c in columns]
