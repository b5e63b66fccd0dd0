"""Token ids in length-delimited binary files with an index of their offsets.

Documents are put in order of their key and tokenized inside the tasks that write
them. A file is a series of frames: the length of the data as an unsigned 64-bit
integer, its masked CRC-32C, the data, and the masked CRC-32C of the data (all
little-endian), which common record readers of training frameworks take as they are.
The data are the document's ids, the end id last: unsigned integers of 16 bits where the
vocabulary allows that, else of 32.

The index is a Parquet table with one row per document: file, offset, length and number
of ids. Any sample or order of it can be read, so shuffling an epoch means shuffling the
index. A task that is run again writes a file of a new name, and only files of tasks
that finished are in the index.

Defined results for odd input: a null text is an empty one and gives the end id alone;
null keys come first; rows with equal keys all stay, in any order; an empty table gives
an empty index. Special tokens are not added. Other columns are handed through in ``row``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.llm.arrays import bound_batches
from gridlens.llm.checksums import crc32c, masked
from gridlens.operators.joins import join_aggregate
from gridlens.session import work_dir

_INDEX = "file string, part int, offset long, n_bytes long, n_ids long, ids_before long"
_FRAME_BYTES = 16
#: Data that a reading task holds at a time, unless a single record is larger.
_READ_BYTES = 4 << 20
#: White space of one byte, and first bytes of characters that may be white space of several bytes.
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_PERHAPS_WHITE = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}
#: Chunks held in memory, about 200 bytes each.
_CHUNKS_KEPT = 1 << 20


def _chunks(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """The texts, cut in front of white space that follows other characters, and the chunks of each text."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    white = _WHITE[data]
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    for size, first in _PERHAPS_WHITE.items():
        cut[size:] &= ~np.isin(data[:-size], first)
    starts = np.cumsum([0, *map(len, texts)])
    cut[starts[:-1][np.diff(starts) > 0]] = True
    at = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
    return chunks, np.diff(np.searchsorted(at, starts))


class ChunkEncoder:
    """Ids of texts, with each distinct word encoded once.

    A byte-level tokenizer splits text in front of white space before it merges bytes,
    so the ids of a text are those of its chunks put together. New chunks are encoded as
    one text and told apart by the number of bytes that each id stands for.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.width = np.zeros(size, dtype=np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.width[number] = len(token)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of new chunks, packed; they are remembered."""
        # White space at the end would run into the next chunk, so these are encoded alone.
        alone = [c[-1].isspace() for c in chunks]
        words = [c for c, a in zip(chunks, alone, strict=True) if not a]
        ids = self._ids(["".join(words)])[0]
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        packed, n = ids.tobytes(), self.dtype.itemsize
        joined = (packed[n * a:n * b] for a, b in pairwise([0, *cuts.tolist()]))
        single = (ids.tobytes() for ids in self._ids([c for c, a in zip(chunks, alone, strict=True) if a]))
        found = [next(single if a else joined) for a in alone]
        self.known.update(zip(chunks, found, strict=True))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if any(s in t for s in self.special for t in texts):
            return self._ids(texts)
        if len(self.known) > _CHUNKS_KEPT:
            self.known.clear()
        # With a line feed in front, which is an id of its own there, the first chunk is like all others.
        bare = [t != "" and (not t[0].isspace() or t[0] in "\x1c\x1d\x1e\x1f") for t in texts]
        chunks, per_text = _chunks([b"\n" * b + t.encode() for t, b in zip(texts, bare, strict=True)])
        chunks = chunks.dictionary_encode()
        distinct, which = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
        packed = list(map(self.known.get, distinct))
        if new := [i for i, p in enumerate(packed) if p is None]:
            for i, p in zip(new, self._learn([distinct[i] for i in new]), strict=True):
                packed[i] = p
        ids = np.frombuffer(b"".join(packed), dtype=self.dtype)
        counts = np.array([len(p) for p in packed], dtype=np.int64) // self.dtype.itemsize
        starts, n = (np.cumsum(counts) - counts)[which], counts[which]
        ends = np.cumsum(n)
        ids = ids[np.arange(n.sum()) + np.repeat(starts - ends + n, n)]
        stops = np.append(0, ends)[np.append(0, np.cumsum(per_text))].tolist()
        return [ids[a + b:z] for (a, z), b in zip(pairwise(stops), bare, strict=True)]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this process, kept from task to task."""
    return ChunkEncoder(tokenizer_file)


def frames(records: list[bytes]) -> list[bytes]:
    """Each record with its length and checksums."""
    sizes = np.array([len(r) for r in records], dtype="<u8")
    heads = masked(crc32c(sizes.view("<u2"), np.full(len(sizes), 4)))
    tails = masked(crc32c(np.frombuffer(b"".join(records), dtype="<u2"), sizes // 2))
    return [size.tobytes() + head.tobytes() + record + tail.tobytes()
            for size, head, record, tail in zip(sizes, heads, records, tails, strict=True)]


def unframed(found: list[bytes]) -> list[bytes]:
    """The records of whole frames; raises if one of them was damaged."""
    records = [f[12:-4] for f in found]
    if frames(records) != found:
        raise ValueError("a record does not match its length or checksums")
    return records


def write_records(docs: DataFrame, columns: list[str], path: str, tokenizer_file: str, key: str = "doc_id",
                  text: str = "text", end_id: int = 0) -> DataFrame:
    """Write the ids of all documents in ascending order of ``key`` below the new folder
    ``path``, which all machines have to reach under that name, and return the index:
    ``row`` (a struct of ``columns``), ``file``, ``offset``, ``n_bytes``, ``n_ids`` and ``start``, the
    number of ids of all documents before. ``tokenizer_file`` has to be a byte-level
    tokenizer present on every machine; ``end_id`` closes each document.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key").select("row", "text")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_INDEX)])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, folder = fs.FileSystem.from_uri(path)
                store.create_dir(f"{folder}/data")
                out = store.open_output_stream(f"{folder}/data/{name}")
            chunks = encoder(tokenizer_file)
            end = np.array([end_id], dtype=chunks.dtype).tobytes()
            records = [ids.tobytes() + end for ids in chunks.encode(batch.column(1).to_pylist())]
            for frame in frames(records):
                out.write(frame)
            sizes = [len(r) for r in records]
            counts = [n // len(end) for n in sizes]
            ids = [*accumulate(counts, initial=before)]
            starts = [*accumulate((n + _FRAME_BYTES for n in sizes), initial=offset)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * len(counts)), pa.array([part] * len(counts), pa.int32()),
                 pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(ids[:-1], pa.int64())],
                names=schema.fieldNames())
            offset, before = starts[-1], ids[-1]
        if out is not None:
            out.close()

    rows.mapInArrow(write, schema).write.parquet(f"{path}/parts")
    index = docs.sparkSession.read.parquet(f"{path}/parts")
    # One row per file: a running sum over these gives each file its place.
    files = index.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    join_aggregate(index, files, "part").select(
        "row", "file", "offset", "n_bytes", "n_ids", (F.col("base") + F.col("ids_before")).alias("start")).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The index's rows with ``ids``, the document's ids as packed unsigned 32-bit integers.

    Works for the whole index as well as for any part or order of it. Lengths and
    checksums are verified.
    """
    schema = StructType([*index.schema, *StructType.fromDDL("ids binary")])
    at = [index.columns.index(c) for c in ("file", "offset", "n_bytes", "n_ids")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, data = None, None
        for whole in batches:
            sizes = np.cumsum(whole.column(at[2]).to_numpy()) // _READ_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), whole.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                batch, found = whole.slice(a, b - a), []
                for file, offset, n, _ in zip(*(batch.column(c).to_pylist() for c in at), strict=True):
                    if file != name:
                        name, data = file, store.open_input_file(f"{folder}/data/{file}")
                    data.seek(offset)
                    found.append(data.read(n + _FRAME_BYTES))
                ids = [np.frombuffer(r, f"<u{len(r) // n}").astype("<u4").tobytes()
                       for r, n in zip(unframed(found), batch.column(at[3]).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                                 names=schema.fieldNames())

    return index.mapInArrow(read, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of every document in ``documents`` and returns what the files hold:
    place, number and CRC-32 of each document's ids."""
    path = f"{work_dir(spark)}/gridlens/tokens/{uuid.uuid4().hex}"
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    index = write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"], path, tokenizer)
    return read_records(index, path).select(
        "row.doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
