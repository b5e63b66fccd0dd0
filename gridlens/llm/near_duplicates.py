"""Near-duplicate documents: an exact Jaccard join on five-word shingles.

Two texts link when their shingle sets overlap by at least 80 % of their union;
linked documents form components. No link is lost:

1. One pass counts shingles and keeps two fixed-size bit tables: which ones repeat
   at all, and which are frequent.
2. Sets are ordered with frequent shingles last, otherwise by hash. Linked sets
   must share a shingle in the first part of that order, so only those parts that
   repeat become inverted lists. Equal sets count once. What precedes the first
   shared shingle is not shared, so its place in both sets bounds their overlap;
   most sets of a large group that differ too much are told apart by that alone.
3. Every member of a list is compared with a few of them, first with the one that
   has the fewest shingles of its own. The links found already join large groups
   of copies; afterwards only members that still lie in different components are
   compared with each other.
4. A parity bitmap of each set bounds its distance to others and discards nearly
   all pairs that are not links. The rest is searched by T-occurrence: short
   inverted lists are merged with a heap, long ones probed by binary search, and
   documents that reach the required overlap are kept.

Defined results for odd input: null texts and texts without words have an empty
set, link with nothing and are their own component; shorter texts than five words
count as one shingle; repeated rows and equal ids are judged by their own text; an
empty table gives an empty result. Columns other than id and text are never read.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import SPACED, Part, bound_batches, byte_values, mix, parts, windows
from gridlens.llm.blocks import bucket_bits, gather, shuffle_blocks
from gridlens.llm.components import connected_components
from gridlens.operators.joins import join_aggregate, materialised_aggregate
from gridlens.session import work_dir

SHINGLE = 5
#: Bits of the two tables; a fuller table costs time, never a link.
REPEATED_BITS, FREQUENT_BITS = 28, 27
#: Lists longer than this make a shingle frequent.
FREQUENT = 10
#: Members of each list that all others are compared with at first.
HEADS = 2
#: Whether sets ``a`` and ``b`` can overlap enough if their first shared shingle is at these places.
REACH = "9 * least(n_a - place_a, n_b - place_b) >= 4 * (n_a + n_b)"
#: Documents compared with one query in one group.
GROUP = 128


def shingle_sets(part: Part, values: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of every text of a part, ascending."""
    words, places = part.words(SPACED, values)
    runs = windows(words, SHINGLE)
    for start, end in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
        if end - start >= SHINGLE:
            own = np.sort(runs[start:end - SHINGLE + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield windows(words[start:end], end - start) if end > start else words[:0]


def _table_place(hashed: np.ndarray, bits: int) -> np.ndarray:
    return mix(hashed) >> np.uint64(64 - bits)


def shingle_tables(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of repeated and of frequent shingles."""
    bits = min(bucket_bits(docs, text), FREQUENT_BITS - 3)

    def produce(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        values = byte_values(lower=True)
        for batch in batches:
            for part in parts(batch.column(0)):
                mixed = mix(np.concatenate(list(shingle_sets(part, values))))
                # The bucket's bits stay on top; the 32 bits after them move to the end and are sent.
                low = np.uint64(64 - bits)
                yield (mixed >> low << low | mixed << np.uint64(bits) >> np.uint64(32),)

    def combine(hashed: np.ndarray) -> tuple[np.ndarray, ...]:
        distinct, counts = np.unique(hashed, return_counts=True)
        return distinct, np.minimum(counts, FREQUENT + 1)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (hashed, counts) in gather(batches, ["u4", "u1"]):
            order = np.argsort(hashed)
            hashed = hashed[order]
            starts = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
            totals = np.add.reduceat(counts[order].astype(np.int64), starts)
            tables = []
            for table_bits, least in ((REPEATED_BITS, 2), (FREQUENT_BITS, FREQUENT + 1)):
                table = np.zeros(1 << (table_bits - bits), dtype=bool)
                table[hashed[starts[totals >= least]] >> np.uint32(32 - table_bits + bits)] = True
                tables.append(pa.array([np.packbits(table).tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *tables], names=["bucket", "repeated", "frequent"])

    marked = shuffle_blocks(docs.select(text), produce, combine, ["u4", "u1"], bits).mapInArrow(
        mark, "bucket int, repeated binary, frequent binary")
    repeated = np.zeros(1 << (REPEATED_BITS - 3), dtype=np.uint8)
    frequent = np.zeros(1 << (FREQUENT_BITS - 3), dtype=np.uint8)
    for row in marked.toLocalIterator():  # 48 MB in all, whatever the input
        for table, piece in ((repeated, row["repeated"]), (frequent, row["frequent"])):
            table[row["bucket"] * len(piece):(row["bucket"] + 1) * len(piece)] = np.frombuffer(piece, dtype=np.uint8)
    return repeated, frequent


def _marked(table: np.ndarray, bits: int, hashed: np.ndarray) -> np.ndarray:
    place = _table_place(hashed, bits)
    return (table[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1


SETS = "n long, set_id long, parity binary, tokens array<long>, places array<int>, n_rare long"


def describe_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: set size, set id, parity bitmap, the repeated shingles of its
    prefix with their places in the set's order, and how many are not frequent."""
    tables = docs.sparkSession.sparkContext.broadcast(shingle_tables(docs, text))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(lower=True)
        repeated, frequent = tables.value
        for batch in batches:
            out: list[tuple] = []
            for part in parts(batch.column(1)):
                for own in shingle_sets(part, values):
                    n = len(own)
                    if not n:
                        out.append((0, 0, b"", [], [], 0))
                        continue
                    often = _marked(frequent, FREQUENT_BITS, own)
                    prefix = np.concatenate([own[~often], own[often]])[:n - (4 * n + 4) // 5 + 1]
                    places = np.flatnonzero(_marked(repeated, REPEATED_BITS, prefix))
                    width = max(64, 1 << (n - 1).bit_length())
                    parity = np.packbits(np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1)
                    set_id = int(mix(np.array([mix(own).sum() + np.uint64(n)]))[0].view(np.int64))
                    out.append((n, set_id, parity.tobytes(), prefix[places].view(np.int64), places, int((~often).sum())))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *[pa.array([x[i] for x in out], t) for i, t in enumerate(types)]],
                names=["doc_id", "text_hash", *[f.split()[0] for f in SETS.split(", ")]])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(run, f"doc_id long, text_hash long, {SETS}")


def _distance_at_least(a: bytes, b: bytes) -> int:
    """Lower bound of the symmetric difference of two sets, from their parity bitmaps."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    if len(x) > len(y):
        x, y = y, x
    if len(x) < len(y):
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _may_link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of set ids that their bitmaps do not rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("parity").alias(f"parity_{side}")), side)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.to_pydict()
            keep = [9 * _distance_at_least(p, q) <= n + m for p, q, n, m in
                    zip(x["parity_a"], x["parity_b"], x["n_a"], x["n_b"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(run, "a long, b long")


def t_occurrence(query: np.ndarray, others: list[np.ndarray]) -> list[int]:
    """Numbers of the sets among ``others`` that link with ``query`` (DivideSkip).

    Each shingle of the query has an inverted list. The longest lists are set
    aside; the others are merged with a heap, and sets seen often enough there are
    looked up in the long lists by binary search.
    """
    sizes = np.array([len(o) for o in others])
    owners = np.repeat(np.arange(len(others)), sizes)
    tokens = np.concatenate(others)
    at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
    shared = query[at] == tokens
    entries = np.sort(at[shared] * len(others) + owners[shared])  # by list, then by set
    bounds = np.searchsorted(entries, np.arange(len(query) + 1) * len(others))
    lengths = np.diff(bounds)
    needed = -(-4 * (len(query) + sizes) // 9)  # overlap of a link: 80 % of the union
    least = int(needed.min())
    n_long = min(least - 1, int(least / (0.01 * np.log2(max(2, lengths.max(initial=1))) + 1)))
    by_length = np.argsort(-lengths, kind="stable")
    long_lists, short_lists = by_length[:n_long], by_length[n_long:]
    seen = np.zeros(len(others), dtype=np.int64)
    for owner in heapq.merge(*[(entries[bounds[k]:bounds[k + 1]] - k * len(others)).tolist()
                               for k in short_lists if lengths[k]]):
        seen[owner] += 1
    candidates = np.flatnonzero(seen >= needed - n_long)
    if len(candidates) and n_long:
        probes = long_lists[:, None] * len(others) + candidates[None, :]
        hit = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
        seen[candidates] += (entries[hit] == probes).sum(axis=0)
    return candidates[seen[candidates] >= needed[candidates]].tolist()


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs whose whole texts link. Each first set is searched for among its
    partners, at most about ``GROUP`` of them in one group."""
    sizes = pairs.groupBy("a").agg((1 + F.floor(F.count(F.lit(1)) / GROUP)).alias("n_groups"))
    dealt = pairs.join(sizes, "a").select(
        F.col("a").alias("query"), F.pmod(F.xxhash64("b"), F.col("n_groups")).alias("part"), F.col("b").alias("set_id"))
    wanted = dealt.unionByName(dealt.select("query", "part", F.col("query").alias("set_id")).distinct())
    wanted = wanted.join(sets.select("set_id", F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")), "set_id")
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = (join_aggregate(texts, wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "inner")
            .select("query", "part", "set_id", "text").repartition("query", "part").sortWithinPartitions("query", "part"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, now, held = byte_values(lower=True), None, {}

        def search() -> pa.RecordBatch:
            query = held.pop(now[0])
            ids = list(held)
            found = [ids[i] for i in t_occurrence(query, [held[i] for i in ids])] if ids else []
            return pa.RecordBatch.from_arrays([pa.array([now[0]] * len(found), pa.int64()), pa.array(found, pa.int64())], names=["a", "b"])

        for batch in batches:
            places = list(zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True))
            for part in parts(batch.column(3)):
                for k, own in enumerate(shingle_sets(part, values), part.first):
                    if now is not None and places[k][:2] != now:
                        yield search()
                        held = {}
                    now = places[k][:2]
                    held[places[k][2]] = own
        if held:
            yield search()

    return rows.mapInArrow(run, "a long, b long")


def linked_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` (null for empty
    sets) of every document; linked documents share a component."""
    spark = docs.sparkSession
    bound_batches(spark)
    root = f"{work_dir(spark)}/gridlens/near/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    described = stored(describe_sets(docs, key, text), "described")
    # One document stands for all with an equal set.
    first = F.min_by(F.struct("doc_id", "text_hash", "n", "parity", "tokens", "places", "n_rare"),
                     F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "text_hash"))
    sets = stored(described.filter("n > 0").groupBy("set_id").agg(first.alias("s")).select("set_id", "s.*"), "sets")
    lists = sets.select("set_id", "n", "n_rare", F.explode(F.arrays_zip("tokens", "places")).alias("at"))
    lists = lists.select("set_id", "n", "n_rare", F.col("at.tokens").alias("token"), F.col("at.places").alias("place"))
    # The set with the smallest share of rare shingles is nearest to the others. More heads are
    # drawn by hash: where copies of copies miss one head, they meet another.
    orders = [F.floor(1_000_000 * F.col("n_rare") / F.col("n")), *[F.xxhash64(F.lit(k), "set_id") for k in range(1, HEADS)]]
    head = [F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a")]
    heads = (lists.groupBy("token").agg(F.count(F.lit(1)).alias("size"),
                                        F.array(*[F.min(F.struct(o.alias("order"), *head)) for o in orders]).alias("heads"))
             .filter("size > 1").select("token", F.explode("heads").alias("head")).select("token", "head.*").drop("order"))
    members = lists.select("token", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    pairs = heads.join(members, "token").filter(f"a <> b and {REACH}").select(*pair).distinct()
    tried = stored(_may_link(pairs, sets), "tried-1")
    links = stored(_links(tried, sets, docs, key, text), "links-1")
    joined = connected_components(links)

    placed = stored(lists.join(joined, F.col("set_id") == F.col("node"), "left")
                    .select("token", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component")), "placed")
    mixed = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least_n"))
             .filter("low <> high"))
    open_ = placed.join(mixed, "token").filter("9 * (n - place) >= 4 * (n + least_n)")
    # A component is named by its smallest set, so that of a list's lowest name is mostly its largest.
    # Of two sets in different components, at least one lies outside it.
    left, right = (rows.select("token", F.col("set_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "place", "component")])
                   for s, rows in (("a", open_.filter("component <> low")), ("b", open_)))
    pairs = left.join(right, "token").filter(f"component_a <> component_b and {REACH}").select(*pair).distinct()
    pairs = pairs.join(tried, ["a", "b"], "left_anti")
    more = stored(_links(stored(_may_link(pairs, sets), "tried-2"), sets, docs, key, text), "links-2")
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))

    return stored(described.join(joined, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("component")), "result")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links reach) of every document."""
    placed = linked_sets(docs, key, text)
    lowest = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id.

    Documents without words all stay.
    """
    placed = linked_sets(docs, key, text).filter("component is not null")
    identity = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "text_hash")
    kept = placed.groupBy("component").agg(F.min(identity).alias("kept"))
    names = placed.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    names = names.join(kept, "component").select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"),
                                                 (identity == F.col("kept")).alias("stays"), "rows")
    # Whole rows travel in one column, so that no name among theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("of_hash"))
    left = rows.join(materialised_aggregate(names.filter("not stays")), same, "left_anti")
    repeated = materialised_aggregate(names.filter("stays and rows > 1"))
    if not repeated.isEmpty():
        # Rows repeated in both id and text are one document too.
        left = left.join(repeated, same, "left_anti").unionByName(
            left.join(repeated, same, "left_semi").dropDuplicates(["id", "hash"]))
    return left.select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document in ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
