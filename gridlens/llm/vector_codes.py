"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so codes and codebooks do not depend on how the rows
are spread over tasks. Inner products still run at the speed of floating-point matrix
products: whole numbers are cut into limbs so small that every product sum is exact in a
float64 (below 2**53), and the sums of the limbs are put together as 64-bit integers.

A round sends the codebooks (some kilobytes) to all tasks. Each task assigns its vectors
and returns one sum and count per entry and component, whatever the number of vectors;
these are added up by Spark.

Defined results for odd input: vectors that are null or hold null or non-finite components
are left out, as are those of another length than the vector with the smallest key; null
keys come last, and equal keys are ordered by their vectors; with fewer vectors than entries
the codebooks are shorter; ties go to the lower entry; an empty table gives an empty result.
Vectors so large that their distances exceed a 64-bit integer raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.operators.joins import join_aggregate, written


@dataclass(frozen=True)
class Codebooks:
    """Entries as whole numbers: (part, entry, component within the part)."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([part[i] for part, i in zip(self.entries, bytes.fromhex(code), strict=True)]) / self.scale


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as float64 limbs of ``bits`` bits, lowest first; the last one holds the sign."""
    limbs = []
    while len(x) and (x.min() < -(1 << bits) or x.max() >= 1 << bits):
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for 64-bit integers whose results fit into 64 bits."""
    bits = (53 - x.shape[1].bit_length()) // 2
    out = np.zeros((len(x), len(y)), dtype=np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            if bits * (i + j) < 64:
                out += (a @ b.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First nearest entry of each row and its squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(x, entries)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(x)), best] + (x * x).sum(axis=1)


def _parts(column: pa.Array, n: int) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.split(flat.reshape(len(column), -1), n, axis=1) if len(column) else []


def _whole_vectors(vectors: DataFrame, columns: list[str], key: str, vector: str, scale: int) -> DataFrame:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), F.when(finite, numbers).alias("whole")).filter(
        "whole is not null")


def _totals(rows: DataFrame, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and counts of the vectors' parts by nearest entry."""
    shape = entries.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for part, x in enumerate(_parts(batch.column(0), shape[0])):
                best, _ = nearest(x, entries[part])
                order = np.argsort(best, kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                sums[part, found] += np.add.reduceat(x[order], starts)
                counts[part] += np.bincount(best, minlength=shape[1])[:, None]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(counts.ravel()[used])],
                                         names=["at", "total", "n"])

    added = rows.select("whole").mapInArrow(add, "at long, total long, n long").groupBy("at").agg(F.sum("total"), F.sum("n"))
    sums, counts = np.zeros(entries.size, dtype=np.int64), np.zeros(entries.size, dtype=np.int64)
    for at, total, n in added.collect():  # one row per component of the codebooks
        sums[at], counts[at] = total, n
    return sums.reshape(shape), counts.reshape(shape)


def compress(vectors: DataFrame, columns: list[str], key: str = "vec_id", vector: str = "embedding", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors and code them: ``row`` (a struct of ``columns``),
    ``code`` (two hexadecimal digits per part) and ``error`` (squared distance of the scaled
    vector to what its code stands for).

    Components are multiplied by ``scale`` and rounded down. The codebooks start from the
    vectors with the smallest keys and move to the mean of their parts, rounded down, in
    each of ``rounds`` rounds. At most 256 entries.
    """
    rows = written(_whole_vectors(vectors, columns, key, vector, scale))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("code string, error long")])
    first = rows.orderBy(F.col("key").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not first:
        return rows.sparkSession.createDataFrame([], schema), Codebooks(np.zeros((parts, 0, 0), dtype=np.int64), scale)
    length = len(first[0].whole)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("whole") == length)
    start = [r.whole for r in rows.orderBy(F.col("key").asc_nulls_last(), "whole").limit(entries).select("whole").collect()]
    largest = rows.agg(F.max(F.greatest(F.array_max("whole"), -F.array_min("whole") - 1))).first()[0] or 0
    if 4 * length * (largest + 1) ** 2 >= 1 << 63:
        raise ValueError("components are too large for 64-bit distances; use a smaller scale")
    books = np.stack(np.split(np.array(start, dtype=np.int64), parts, axis=1))
    for _ in range(rounds):
        sums, counts = _totals(rows, books)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(x, book) for x, book in zip(_parts(batch.column(1), parts), books)]
            if found:
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))],
                    names=schema.fieldNames())

    return rows.select("row", "whole").mapInArrow(assign, schema), Codebooks(books, scale)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector in ``embeddings``, with the total error of its label
    and the digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), ["vec_id", "label"])
    coded = written(coded.select("row.*", "code", "error"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return join_aggregate(coded, labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
