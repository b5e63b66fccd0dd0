"""Perplexity under an interpolated modified Kneser-Ney bigram model.

Spark counts and numbers the words of the training documents by 64-bit hashes, and
then counts pairs of these numbers. The counts are stored as sorted arrays, one set
of files per range of keys, in the shared work folder; tasks map these files into
memory, so workers of a machine share one copy and load only what they look up.

The folder must be mounted on all machines (a local path or ``file:`` URI); files
appear under their final name only when complete, so a repeated task is harmless.

Defined results for odd input: a null text is an empty one and consists of its end
alone; a null document id counts as held out; repeated rows count and score like
any others; with no training documents all words are unknown and equally likely;
an empty table gives an empty result. Columns other than id and text are never read.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import SPACED, Part, bound_batches, byte_values, mix, parts, unmix
from gridlens.llm.blocks import bucket_bits, gather, shuffle_blocks, summed
from gridlens.session import work_dir

#: Stand-in for the hash of a text's end.
END = np.uint64(0x5EED0E4D5EED0E4D)

#: Largest count that fits a byte; nearly all pairs are rarer.
MOST = 255


def tokens_of(part: Part, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and where texts start."""
    words, places = part.words(SPACED, values)
    return np.insert(words, places[1:], END), places + np.arange(len(places))


def pair_keys(before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """One key per pair of word numbers; no two pairs share one."""
    return mix((before << np.uint64(32)) | numbers)


def in_pieces(keys: np.ndarray, *columns: np.ndarray, most: int = (1 << 32) - 1) -> tuple[np.ndarray, ...]:
    """Sums per key (see :func:`summed`), those above ``most`` as several entries that add up:
    sums travel as 32-bit numbers, however large they grow."""
    keys, *sums = summed(keys, *columns)
    if not len(keys) or max(int(s.max()) for s in sums) <= most:
        return keys, *sums
    n = np.maximum(1, -(-np.max(sums, axis=0) // most))
    piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(keys, n), *[np.clip(np.repeat(s, n) - piece * most, 0, most) for s in sums]


class Arrays:
    """Columns sorted by their first one, in files per range of hashes."""

    def __init__(self, folder: str, name: str, n_columns: int, bits: int):
        self.folder, self.name, self.n_columns, self.bits = folder, name, n_columns, bits

    def _path(self, bucket: int, column: int) -> str:
        return f"{self.folder}/{self.name}-{bucket}-{column}.npy"

    def save(self, bucket: int, keys: np.ndarray, *columns: np.ndarray) -> None:
        for i, column in enumerate((keys, *columns)):
            part = f"{self._path(bucket, i)}.{uuid.uuid4().hex}"
            with open(part, "wb") as out:
                np.save(out, column)
            os.replace(part, self._path(bucket, i))

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Values of all columns but the first for each key, 0 where it is absent."""
        distinct, back = np.unique(keys, return_inverse=True)
        out = [np.zeros(len(distinct), dtype=np.int64) for _ in range(self.n_columns - 1)]
        buckets, starts = np.unique(distinct >> np.uint64(64 - self.bits), return_index=True)
        for bucket, start, end in zip(buckets.tolist(), starts, [*starts, len(distinct)][1:], strict=True):
            stored = _mapped(self._path(bucket, 0))
            if stored is None or not len(stored):
                continue
            own = distinct[start:end]
            at = np.minimum(np.searchsorted(stored, own), len(stored) - 1)
            hit = stored[at] == own
            for i, values in enumerate(out):
                values[start:end][hit] = _mapped(self._path(bucket, i + 1))[at[hit]]
        return [values[back] for values in out]


# Linux lets a process map 65,530 files unless told otherwise.
@functools.lru_cache(maxsize=40_000)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def discounts(counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how
    many entries occur once, twice, three and four times."""
    if min(counts) <= 0:
        return np.array([0, 0.5, 1, 1.5])
    y = counts[0] / (counts[0] + 2 * counts[1])
    found = [k - (k + 1) * y * counts[k] / counts[k - 1] for k in (1, 2, 3)]
    return np.array([0, *[min(max(d, 0.0), float(k)) for k, d in enumerate(found, 1)]])


class BigramModel:
    """Counts of a training corpus; ``train`` fills it and ``score`` reads it."""

    def __init__(self, folder: str, bits: int):
        self.words = Arrays(folder, "words", 3, bits)  # hash, count, place in its range of hashes from 1 on
        self.pairs = Arrays(folder, "pairs", 2, bits)  # key, count up to MOST
        self.frequent_pairs = Arrays(folder, "frequent-pairs", 2, bits)  # key, count from MOST on
        # Key of a number; as context: tokens after it, words after it once, twice and more; as word: contexts.
        self.contexts = Arrays(folder, "contexts", 6, bits)
        self.n_tokens = self.n_words = self.n_pairs = 0
        self.words_before = np.zeros(1 << bits, dtype=np.int64)  # each range of hashes
        self.pair_discounts = self.word_discounts = discounts([0])
        self.free = 1.0

    def look_up(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count and number of every token, and the number of the word before it.

        Known words are numbered from 1 on, unknown ones are 0, and the place before
        a text's first word has the number after the last.
        """
        counts, places = self.words.find(tokens)
        first = self.words_before[tokens >> np.uint64(64 - self.words.bits)]
        numbers = np.where(places > 0, first + places, 0).astype(np.uint64)
        before = np.roll(numbers, 1)
        before[starts[:-1]] = self.n_words + 1
        return counts, numbers, before

    def train(self, docs: DataFrame, text: str) -> None:
        texts, bits = docs.select(text), self.words.bits
        words, pairs, frequent, contexts = self.words, self.pairs, self.frequent_pairs, self.contexts

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            for part in (p for b in batches for p in parts(b.column(0))):
                tokens, _ = tokens_of(part, byte_values(lower=True))
                yield summed(tokens, np.ones(len(tokens), dtype=np.int64))

        def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            for part in (p for b in batches for p in parts(b.column(0))):
                _, numbers, before = self.look_up(*tokens_of(part, byte_values(lower=True)))
                yield summed(pair_keys(before, numbers), np.ones(len(numbers), dtype=np.int64))

        def store_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, columns in gather(batches, ["u8", "u4"]):
                keys, counts = summed(*columns)
                words.save(bucket, keys, counts, np.arange(1, len(keys) + 1, dtype=np.uint32))
                yield pa.RecordBatch.from_pydict({"bucket": [bucket], "n": [int(counts.sum())], "v": [len(keys)]})

        def store_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
            """Stores a bucket of pairs and passes on what they say about either word."""
            for bucket, columns in gather(batches, ["u8", "u4"]):
                keys, counts = summed(*columns)
                pairs.save(bucket, keys, np.minimum(counts, MOST).astype(np.uint8))
                often = counts >= MOST
                frequent.save(bucket, keys[often], counts[often])
                plain, zero = unmix(keys), np.zeros(len(keys), dtype=np.int64)
                yield (mix(plain >> np.uint64(32)), counts, *[(counts == k) * 1 for k in (1, 2)], (counts > 2) * 1,
                       zero, (counts == 3) * 1, (counts == 4) * 1)
                yield mix(plain & np.uint64(0xFFFFFFFF)), *[zero] * 4, zero + 1, zero, zero

        def store_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bucket, columns in gather(batches, ["u8", *["u4"] * 7]):
                keys, *sums = summed(*columns)
                contexts.save(bucket, keys, sums[0], *[s.astype(np.uint32) for s in sums[1:5]])
                yield pa.RecordBatch.from_pydict(
                    {f"p{k}": [int(s.sum())] for k, s in zip((1, 2, 3, 4), (sums[1], sums[2], sums[5], sums[6]), strict=True)}
                    | {f"w{k}": [int((sums[4] == k).sum())] for k in (1, 2, 3, 4)}
                    | {"more": [int((sums[4] > 2).sum())], "pairs": [int(sums[4].sum())]})

        totals = shuffle_blocks(texts, count_words, in_pieces, ["u8", "u4"], bits).mapInArrow(store_words, "bucket long, n long, v long")
        for bucket, n, v in sorted(totals.collect()):
            self.words_before[bucket] = self.n_words
            self.n_tokens, self.n_words = self.n_tokens + n, self.n_words + v
        if self.n_words >= (1 << 32) - 1:
            raise ValueError("more distinct words than 32-bit numbers")
        found = shuffle_blocks(texts, count_pairs, in_pieces, ["u8", "u4"], bits)
        names = ["p1", "p2", "p3", "p4", "w1", "w2", "w3", "w4", "more", "pairs"]
        t = (shuffle_blocks(found, store_pairs, in_pieces, ["u8", *["u4"] * 7], bits)
             .mapInArrow(store_contexts, ", ".join(f"{c} long" for c in names)).agg(*[F.sum(c).alias(c) for c in names]).first())
        self.n_pairs = t["pairs"] or 0
        if self.n_pairs:
            self.pair_discounts = discounts([t[f"p{k}"] for k in (1, 2, 3, 4)])
            self.word_discounts = discounts([t[f"w{k}"] for k in (1, 2, 3, 4)])
            self.free = float(self.word_discounts[1:] @ [t["w1"], t["w2"], t["more"]]) / self.n_pairs

    def score(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of every token after the word before it."""
        counts, numbers, before = self.look_up(tokens, starts)
        contexts = self.contexts.find(mix(numbers))[4]
        lower = self.free / (self.n_words + 1)
        if self.n_pairs:
            lower = lower + (contexts - self.word_discounts[np.minimum(contexts, 3)]) / self.n_pairs
        total, once, twice, more, _ = self.contexts.find(mix(before))
        keys = pair_keys(before, numbers)
        seen = self.pairs.find(keys)[0]
        often = seen == MOST
        seen[often] = np.maximum(MOST, self.frequent_pairs.find(keys[often])[0])
        d, known = self.pair_discounts, np.maximum(total, 1)
        own = (seen - d[np.minimum(seen, 3)]) / known + (d[1] * once + d[2] * twice + d[3] * more) / known * lower
        return counts, np.log10(np.where(total > 0, own, lower))


def shared_folder(spark: SparkSession) -> str:
    """A new folder that driver and workers can open as a path."""
    place = urlparse(work_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError("the language model needs spark.checkpoint.dir on a file system that all machines mount")
    folder = f"{place.path}/gridlens/language-model/{uuid.uuid4().hex}"
    os.makedirs(folder)
    return folder


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Trains on all documents but one fold and scores every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model), both as
    log10 probabilities of the whole text, and the ``perplexity`` per token.
    """
    bound_batches(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))
    rows = docs.select(F.col(key).alias("doc_id"), held_out.alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    model = BigramModel(shared_folder(docs.sparkSession), bucket_bits(docs, text))
    model.train(rows.filter("not held_out"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(lower=True)
        whole = model.n_tokens + 0.1 * (model.n_words + 1)
        for batch in batches:
            sums: list[list[np.ndarray]] = [[], [], [], []]
            for part in parts(batch.column(2)):
                tokens, starts = tokens_of(part, values)
                counts, scores = model.score(tokens, starts)
                for out, x in zip(sums, (np.ones(len(tokens), dtype=np.int64), (counts > 0) * 1,
                                         np.log10((counts + 0.1) / whole), scores), strict=True):
                    out.append(np.add.reduceat(x, starts[:-1]))
            n, known, base, score = [np.concatenate(s) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n), pa.array(known), pa.array(np.full(len(n), model.n_tokens)),
                 pa.array(base), pa.array(score), pa.array(10 ** np.minimum(-score / n, 300))], names=names)

    fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    names = ["doc_id", *[f.split()[0] for f in fields.split(", ")]]
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {fields}")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every whole text in ``documents``."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
