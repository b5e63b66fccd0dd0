"""Finds benchmark passages in documents with an FM-index per shard of documents.

Benchmark items are cut into windows of ten words. Every task indexes its
documents shard by shard: the words are sorted by what follows them, the
Burrows-Wheeler transform goes into a wavelet matrix, and all windows are searched
backwards through its ranks at once. Sampled suffix positions locate the hits,
which merge into removal spans. Words that no benchmark item holds can never be
part of a hit; they become breaks between the indexed runs, and runs shorter than
the shortest window are left out, which keeps the index small and the result exact.

The benchmark is the query set. It reaches the tasks in blocks of bounded size.

Defined results for odd input: null texts have no words and are clean; repeated
rows are judged alike; items without words match nothing; items with equal ids
count once and a null item id is left out of the item list; either table may be
empty. Columns other than the named ones are handed through untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gridlens.llm.arrays import ALPHANUMERIC, Part, bound_batches, byte_values, parts
from gridlens.operators.joins import written

WINDOW = 10
#: Benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20
#: Every how many text positions the index keeps a suffix position.
SAMPLE = 8


class FMIndex:
    """Searches a sequence of small numbers."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0).astype(np.int64)  # 0 ends the text and occurs nowhere else
        n = len(text)
        order, step = np.argsort(text, kind="stable"), 1
        rank = np.unique(text, return_inverse=True)[1]
        while rank.max() < n - 1:  # prefix doubling until all suffixes differ
            behind = np.zeros(n, dtype=np.int64)
            behind[:n - step] = rank[step:] + 1
            pair = rank * (n + 1) + behind
            order = np.argsort(pair, kind="stable")
            ordered = pair[order]
            rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            step *= 2
        last = text[order - 1]
        self.counts = np.searchsorted(np.sort(text), np.arange(text.max() + 2))
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):  # wavelet matrix, highest bit first
            ones = (last >> bit) & 1
            ranks = np.append(0, np.cumsum(ones))
            self.levels.append((bit, ranks, n - int(ranks[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.bwt = text[order - 1]
        kept = order % SAMPLE == 0
        self.sampled, self.positions = np.append(0, np.cumsum(kept)), order[kept]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        start = np.zeros_like(places)
        for bit, ranks, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            places = np.where(one, zeros + ranks[places], places - ranks[places])
        return places - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns of equal length (one per row), by backward search."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.bwt), dtype=np.int64)
        for symbols in patterns.T[::-1] + 1:
            known = symbols < len(self.counts) - 1
            symbols = np.where(known, symbols, 0)
            low = self.counts[symbols] + self.rank(symbols, low)
            high = np.where(known, self.counts[symbols] + self.rank(symbols, high), low)
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text to the nearest sampled one."""
        steps, found = np.zeros_like(places), np.full(len(places), -1)
        open_ = np.arange(len(places))
        while len(open_):
            at = places[open_]
            kept = self.sampled[at + 1] > self.sampled[at]
            found[open_[kept]] = self.positions[self.sampled[at[kept]]] + steps[open_[kept]]
            open_, at = open_[~kept], at[~kept]
            symbols = self.bwt[at]
            places[open_] = self.counts[symbols] + self.rank(symbols, at)
            steps[open_] += 1
        return found


class Phrases:
    """The distinct windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        column = pa.array([text for _, text in items], pa.string())
        values, found = byte_values(lower=True), {}
        for part in parts(column):
            words, places = part.words(ALPHANUMERIC, values)
            for k in range(len(places) - 1):
                own = words[places[k]:places[k + 1]]
                for i in range(max(1, len(own) - WINDOW + 1) if len(own) else 0):
                    found.setdefault(tuple(own[i:i + WINDOW].tolist()), set()).add(items[part.first + k][0])
        self.vocabulary = np.unique(np.array([w for p in found for w in p], dtype=np.uint64))
        self.by_length = {}
        for size in sorted({len(p) for p in found}):
            chosen = [p for p in found if len(p) == size]
            symbols = np.searchsorted(self.vocabulary, np.array(chosen, dtype=np.uint64)) + 1
            self.by_length[size] = symbols, [sorted(i for i in found[p] if i is not None) for p in chosen]

    def hits(self, part: Part, values: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set]]]:
        """Words per text; for texts with hits, their hit words and items."""
        words, places = part.words(ALPHANUMERIC, values)
        counts = np.diff(places)
        if not len(self.vocabulary) or not len(words):
            return counts, {}
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == words, at + 1, 0)
        # A break after each text, so that no window crosses into the next one.
        ends = places[1:]
        symbols = np.insert(symbols, ends, 0)
        origin = np.insert(np.arange(len(words)), ends, -1)
        breaks = np.flatnonzero(np.concatenate([[True], symbols == 0, [True]])) - 1
        length = np.diff(breaks) - 1
        keep = np.repeat(length >= min(self.by_length), length + 1)[:len(symbols)]  # a run with the break behind it
        symbols, origin = symbols[keep], origin[keep]
        found: dict[int, tuple[np.ndarray, set]] = {}
        if not len(symbols):
            return counts, found
        index = FMIndex(symbols)
        for size, (patterns, items) in self.by_length.items():
            low, high = index.search(patterns)
            which = np.repeat(np.arange(len(patterns)), high - low)
            if not len(which):
                continue
            inner = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            first = origin[index.locate(np.repeat(low, high - low) + inner)]
            text = np.searchsorted(places, first, side="right") - 1
            for word, row, pattern in zip(first.tolist(), text.tolist(), which.tolist(), strict=True):
                hit, ids = found.setdefault(row, (np.zeros(counts[row], dtype=bool), set()))
                hit[word - places[row]:word - places[row] + size] = True
                ids.update(items[pattern])
        return counts, found


def _merged(hit: np.ndarray) -> list[int]:
    """Start and end of every run of hit words, in one list."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).tolist()


def _search(rows: DataFrame, phrases: Phrases) -> DataFrame:
    """Adds the hits of one benchmark block to ``spans`` and ``items``."""
    block = rows.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(lower=True)
        for batch in batches:
            n_words = np.zeros(len(batch), dtype=np.int64)
            spans, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for part in parts(batch.column(1)):
                counts, found = block.value.hits(part, values)
                n_words[part.first:part.first + len(counts)] = counts
                for row, (hit, ids) in found.items():
                    at = part.first + row
                    for start, end in zip(spans[at][::2], spans[at][1::2], strict=True):
                        hit[start:end] = True
                    spans[at], items[at] = _merged(hit), sorted({*items[at], *ids})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words), pa.array(spans, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], names=["row", "text", "n_words", "spans", "items"])

    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()),
                         StructField("spans", ArrayType(IntegerType())), StructField("items", ArrayType(StringType()))])
    return rows.mapInArrow(run, schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, columns: list[str], text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``row`` (a struct of ``columns``), ``n_words``, the ``spans`` of hit words
    (starts and exclusive ends in turn) and the sorted ids of the ``items`` found."""
    bound_batches(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + 2 * total // BLOCK_BYTES  # hashing spreads the items; twice as many blocks leave room
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    for block in range(n_blocks):
        if block:  # ends the search for one block before the next one begins, so memory holds one at a time
            rows = written(rows)
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        rows = _search(rows, Phrases([tuple(r) for r in own.distinct().collect()]))
    return rows.drop("text")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every whole text of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), ["doc_id"])
    n_hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                        F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select("row.*", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")
