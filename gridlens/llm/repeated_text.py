"""Removes passages that occur more than once anywhere in a corpus, byte by byte.

Every byte that lies in a 200-byte string with a second occurrence is removed.
Sorting all suffixes of a corpus would shuffle many times its size, so only
suffixes that can matter are sorted:

1. Each 200-byte window is assigned to an anchor, the 40-byte string in it with the
   smallest hash. Equal windows have equal anchors, and one anchor serves about
   eighty neighbouring windows. Anchors that occur once end here.
2. Where all windows of an anchor recur together (the inside of a shared passage)
   the hash of that stretch of text decides for all of them.
3. At the edges of passages the text around the anchor is fetched and its suffixes
   are sorted by prefix hash. Equal neighbours are checked: a binary search over
   prefix hashes finds how far two suffixes agree, and the bytes themselves confirm it.

Anchors shared by very many texts are sorted in parts; what stays unique in its
part then meets the other parts, keyed by window, so no group has to fit one task.

Defined results for odd input: null texts are empty; texts under 200 bytes keep all
bytes; repeated rows lose everything if they are long enough; an empty table gives
an empty result. Columns other than the named ones are never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import Part, bound_batches, byte_values, hashes, mix, parts
from gridlens.llm.blocks import bucket_bits, gather, shuffle_blocks
from gridlens.operators.joins import join_aggregate
from gridlens.session import work_dir

LENGTH = 200
ANCHOR = 40
#: Windows handled at a time; positions within such a step take 18 bits.
STEP = 1 << 17
OPEN = ["u8", "i8", "i4", "u1"]  # window, text id, place, whether it was found again
#: Stretches of text around one anchor that are sorted together.
GROUP = 512


def anchored_runs(part: Part, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: hash of the anchor, hash of the
    run's whole text, its first window and its last one (positions in the part)."""
    sums = part.prefix_hashes(values)
    valid = np.zeros(max(0, len(part.data) - LENGTH + 1), dtype=bool)
    for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True):
        if end - start >= LENGTH:
            valid[start:end - LENGTH + 1] = True
    found: list[tuple[np.ndarray, ...]] = []
    span = LENGTH - ANCHOR + 1
    for first in range(0, len(valid), STEP):
        own = valid[first:first + STEP]
        if not own.any():
            continue
        at = np.arange(first, first + len(own) + span - 1)
        lowest = hashes(sums, at, at + ANCHOR) & ~np.uint64(STEP * 2 - 1) | (at - first).astype(np.uint64)
        width = 1
        while 2 * width <= span:  # minimum over all windows by doubling
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:len(own)], lowest[span - width:span - width + len(own)])
        edge = np.flatnonzero((lowest[1:] != lowest[:-1]) | (own[1:] != own[:-1])) + 1
        starts, ends = np.append(0, edge), np.append(edge, len(own)) - 1
        kept = own[starts]
        starts, ends = starts[kept], ends[kept]
        anchor = (lowest[starts] & np.uint64(STEP * 2 - 1)).astype(np.int64) + first
        starts, ends = starts + first, ends + first
        text = hashes(sums, starts, ends + LENGTH)
        # Anchors have the smallest hashes around, so these are mixed before they choose a bucket.
        found.append((mix(hashes(sums, anchor, anchor + ANCHOR)), mix(text + (anchor - starts).astype(np.uint64)), starts, ends))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in ("u8", "u8", "i8", "i8"))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


ENTRY = ["u8", "u8", "i8", "i4", "i4"]  # anchor, text of the run, text id, first window, last window


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    columns = tuple(c[order] for c in columns)
    new = np.append(True, np.any([c[1:] != c[:-1] for c in columns[:4]], axis=0))[:len(order)]
    return tuple(c[new] for c in columns)


def shared_runs(rows: DataFrame, bits: int) -> DataFrame:
    """Runs whose anchor occurs elsewhere: ``text_id``, ``first``, ``last``, whether
    the whole run ``recurs``, whether it has to be ``sorted`` with others of its
    ``anchor``, and in how many ``n_groups``."""
    def produce(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        values = byte_values(lower=False)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in parts(batch.column(1)):
                anchor, text, first, last = anchored_runs(part, values)
                row = np.searchsorted(part.offsets, first, side="right") - 1
                yield anchor, text, ids[part.first + row], first - part.offsets[row], last - part.offsets[row]

    names = ["text_id", "first", "last", "recurs", "sorted", "anchor", "n_groups"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in gather(batches, ENTRY):
            anchor, text, text_id, first, last = _distinct(*columns)
            if not len(anchor):
                continue
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new_text = new_anchor | np.append(True, text[1:] != text[:-1])
            group, kind = np.cumsum(new_anchor) - 1, np.cumsum(new_text) - 1
            recurs = np.bincount(kind)[kind] > 1
            n_kinds = np.bincount(group[new_text])[group]  # different texts around one anchor
            ordered = new_text & (n_kinds > 1)  # one of each kind stands for all
            keep = recurs | ordered
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (
                text_id, first, last, recurs, ordered, anchor.view(np.int64), (1 + n_kinds // GROUP).astype(np.int32))], names=names)

    return shuffle_blocks(rows, produce, _distinct, ENTRY, bits).mapInArrow(
        compare, "text_id long, first int, last int, recurs boolean, sorted boolean, anchor long, n_groups int")


def _agree(data: np.ndarray, sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to LENGTH, the suffixes at ``a`` and ``b`` share: binary search over prefix hashes."""
    length = np.zeros(len(a), dtype=np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        longer = np.minimum(length + step, LENGTH)
        same = hashes(sums, a, a + longer) == hashes(sums, b, b + longer)
        length = np.where(same, longer, length)
        step //= 2
    return length


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorts the suffixes of some stretches of text that are at least LENGTH long.

    Returns for each window its stretch, its place there, its hash and whether it
    occurs again among the stretches.
    """
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    part = Part(0, np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
    sums = part.prefix_hashes(byte_values(lower=False))
    counts = np.diff(offsets) - LENGTH + 1
    stretch = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[stretch] + place
    hashed = hashes(sums, start, start + LENGTH)
    order = np.argsort(hashed, kind="stable")
    same = np.flatnonzero(hashed[order[1:]] == hashed[order[:-1]])
    a, b = order[same], order[same + 1]
    # Along a shared passage neighbouring windows pair up in the same way: the
    # first pair is compared in full, each further one by its last byte.
    along = np.argsort(a)
    a, b = a[along], b[along]
    follows = np.append(False, (np.diff(a) == 1) & (np.diff(b) == 1) & (np.diff(start[a]) == 1) & (np.diff(start[b]) == 1))[:len(a)]
    ok = part.data[start[a] + LENGTH - 1] == part.data[start[b] + LENGTH - 1]
    heads = np.flatnonzero(~follows)
    for k in range(0, len(heads), 10_000):
        some = heads[k:k + 10_000]
        x, y = start[a[some]], start[b[some]]
        inner = np.arange(LENGTH)
        ok[some] = (_agree(part.data, sums, x, y) == LENGTH) & (part.data[x[:, None] + inner] == part.data[y[:, None] + inner]).all(axis=1)
    again = np.zeros(len(start), dtype=bool)
    again[a[ok]] = again[b[ok]] = True
    return stretch, place, hashed, again


def sorted_edges(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Repeated windows (``text_id``, ``first``, ``last``) among runs that share an
    anchor. Rows with ``windows`` set hold packed arrays instead: hashes, text ids,
    places and findings of windows that have to meet the other parts of their group."""
    wanted = runs.filter("sorted").groupBy("text_id").agg(
        F.collect_list(F.struct("first", "last", "anchor", "n_groups")).alias("runs"))
    # One of several copies of a text stands for all.
    wanted = wanted.join(texts.groupBy("text_id").agg(F.min("key").alias("of_key")), "text_id").withColumnRenamed("text_id", "of")
    # Positions count bytes, so the text is cut as binary.
    cut = (join_aggregate(texts, wanted, (F.col("text_id") == F.col("of")) & F.col("key").eqNullSafe(F.col("of_key")), "inner")
           .select("text_id", F.encode("text", "UTF-8").alias("data"), F.explode("runs").alias("run")).select("text_id", "data", "run.*")
           .select("text_id", "first", "anchor", "n_groups", F.pmod(F.xxhash64("text_id", "first"), F.col("n_groups")).alias("part"),
                   F.expr(f"substring(data, first + 1, last - first + {LENGTH})").alias("stretch"))
           .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    fields = ["text_id", "first", "last", "windows"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def search() -> pa.RecordBatch:
            # Many small groups are sorted together; equal windows have equal anchors, so this changes nothing.
            stretch, place, hashed, again = repeated_windows([r["stretch"] for r in held])
            split = np.array([r["n_groups"] > 1 for r in held])[stretch]
            ids = np.array([r["text_id"] for r in held], dtype=np.int64)[stretch]
            first = np.array([r["first"] for r in held], dtype=np.int64)[stretch] + place
            # One of each repeated window is enough to meet the other parts of its group.
            alone = np.zeros(len(first), dtype=bool)
            alone[np.unique(hashed, return_index=True)[1]] = True
            open_ = split & (alone | ~again)
            edge = np.flatnonzero(np.append(True, (np.diff(stretch) != 0) | (again[1:] != again[:-1])))
            ends = np.append(edge[1:], len(again)) - 1
            edge, ends = edge[again[edge]], ends[again[edge]]
            packed = [c[open_].astype(k).tobytes() for c, k in zip((hashed, ids, first, again), OPEN, strict=True)]
            return pa.RecordBatch.from_arrays([
                pa.array([*ids[edge].tolist(), None], pa.int64()), pa.array([*first[edge].tolist(), None], pa.int32()),
                pa.array([*first[ends].tolist(), None], pa.int32()),
                pa.array([*[None] * len(edge), packed if open_.any() else None], pa.list_(pa.binary()))], names=fields)

        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= 2 * GROUP and (row["anchor"], row["part"]) != last:
                    yield search()
                    held = []
                last = row["anchor"], row["part"]
                held.append(row)
        if held:
            yield search()

    return cut.mapInArrow(run, "text_id long, first int, last int, windows array<binary>")


def met_windows(edges: DataFrame, bits: int) -> DataFrame:
    """Windows that were unique in their part of a group but occur in another one."""
    def produce(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                yield tuple(np.frombuffer(c, dtype=k) for c, k in zip(packed, OPEN, strict=True))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (hashed, ids, first, again) in gather(batches, OPEN):
            _, kind, counts = np.unique(hashed, return_inverse=True, return_counts=True)
            new = (counts[kind] > 1) & (again == 0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(first[new]), pa.array(first[new])],
                                             names=["text_id", "first", "last"])

    return shuffle_blocks(edges.filter("windows is not null").select("windows"), produce, lambda *c: c, OPEN, bits).mapInArrow(
        meet, "text_id long, first int, last int")


def remove_repeats(docs: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (a struct of ``columns``), ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept``, the remaining bytes."""
    spark = docs.sparkSession
    bound_batches(spark)
    root = f"{work_dir(spark)}/gridlens/repeats/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    body = F.coalesce(text, F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("text_id"), body.alias("text"), F.col(key).alias("key"))
    bits = bucket_bits(docs, text)
    runs = stored(shared_runs(texts.drop("key"), bits), "runs")
    edges = stored(sorted_edges(texts, runs), "edges")
    copies = texts.groupBy("text_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("n_bytes"))
    ranges = (runs.filter("recurs").select("text_id", "first", "last")
              .unionByName(edges.filter("text_id is not null").select("text_id", "first", "last"))
              .unionByName(met_windows(edges, bits))
              .unionByName(copies.filter(f"n > 1 and n_bytes >= {LENGTH}")
                           .select("text_id", F.lit(0).alias("first"), (F.col("n_bytes") - LENGTH).cast("int").alias("last"))))
    found = ranges.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")).withColumnRenamed("text_id", "of")
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(body).alias("text_id"), body.alias("text"))
    rows = join_aggregate(rows, found, F.col("text_id") == F.col("of")).select("row", "text", "ranges")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data = value.as_py().encode()
                spans: list[list[int]] = []
                for r in sorted(ranges.as_py() or [], key=lambda r: r["first"]):
                    if spans and r["first"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r["last"] + LENGTH)
                    else:
                        spans.append([r["first"], r["last"] + LENGTH])
                cuts = [0, *[x for s in spans for x in s], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([x[i] for x in out], t) for i, t in enumerate(types)]],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document in ``documents`` without passages that recur."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs, ["doc_id"]).select("row.*", "n_bytes", "n_removed", "n_spans", "kept_sha256")
