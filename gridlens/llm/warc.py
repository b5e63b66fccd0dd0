"""Web archives without repeated payloads.

Pages are written as WARC 1.1 records. Of pages with equal payloads one is stored
as a response and the others as revisits that refer to it. Only headers (payload
digest, page id) are shuffled to decide that; payloads go from the input straight
into the archives, each record as a gzip member of its own, so that standard tools can
start at any of them. Reading takes the archives apart by their length fields and
joins revisits to the responses they refer to.

Defined results for odd input: a null page is an empty payload; where the largest
page id of equal payloads occurs in several rows, all of these are responses; a
null page id ranks lowest; an empty table gives an empty archive and result.
Columns other than the three named ones are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import time
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import bound_batches
from gridlens.operators.joins import join_aggregate, written
from gridlens.session import work_dir

#: Uncompressed bytes aimed at in one archive file; readers hold one record in memory.
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = "page_id long, record_id string, record_type string, refers_to_id string, payload_digest string, payload_bytes long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: forty bits at a time, from ten hexadecimal digits to eight others."""
    hashed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hashed, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", page_id, digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in (
        (1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page into archives below the new folder ``path``, which all
    machines have to reach under that name.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with the
    largest id is the response. A file ends with the record that takes it to ``file_bytes``.
    The table ``files`` lists the complete archives; a repeated task writes others, which it
    then lists instead.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        payload.alias("payload"), payload_digest(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("n_bytes"))
    repeated = (rows.filter(F.col("n_bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select(F.col("digest").alias("of"), "first_id"))
    rows = join_aggregate(rows, repeated, F.col("digest") == F.col("of"))
    revisit = F.col("of").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    stored = F.when(revisit, "").otherwise(F.col("payload"))
    refers = F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "),
                                      _record_id(F.col("first_id"), F.col("digest")), F.lit("\r\n"))).otherwise("")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest")),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A"),
        F.lit(time.strftime("\r\nWARC-Date: %Y-%m-%dT%H:%M:%SZ\r\n", time.gmtime())), refers,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.coalesce(F.concat(F.lit("\r\nPage-ID: "), F.col("page_id").cast("string")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(stored)).cast("string"), F.lit("\r\n\r\n"), http)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/archives")
        out, names, sizes = None, [], []
        for batch in batches:
            for parts in zip(batch.column(0), batch.column(1), strict=True):
                if out is None:
                    names.append(f"pages-{attempt}-{len(names):05d}.warc.gz")
                    sizes.append(0)
                    out = store.open_output_stream(f"{folder}/archives/{names[-1]}", compression=None)
                record = b"".join([*(x.as_buffer() for x in parts), b"\r\n\r\n"])
                out.write(gzip.compress(record, 6))
                sizes[-1] += len(record)
                if sizes[-1] >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string()), "n_bytes": pa.array(sizes, pa.int64())})

    rows.select(head.alias("head"), stored.alias("payload")).mapInArrow(write, "file string, n_bytes long").write.parquet(f"{path}/files")


def records_of(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an unpacked archive."""
    while archive.readline():  # the version
        fields = {}
        while line := archive.readline().decode("utf-8").rstrip("\r\n"):
            name, _, value = line.partition(": ")
            fields[name.lower()] = value
        yield fields, archive.read(int(fields["content-length"]))
        archive.read(4)


def _header(fields: dict[str, str], block: bytes) -> tuple:
    page = int(fields["page-id"]) if "page-id" in fields else None
    if fields["warc-type"] == "revisit":
        return page, fields["warc-record-id"], "revisit", fields["warc-refers-to"], None, None
    payload = memoryview(block)[block.index(b"\r\n\r\n") + 4:]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page, fields["warc-record-id"], "response", None, digest, len(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; digest and length are those of the payload that is
    stored with the record or, for revisits, with the response it refers to."""
    names = [f.split()[0] for f in HEADERS.split(", ")]
    types = [pa.int64(), *[pa.string()] * 4, pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{folder}/archives/{file}", compression=None) as packed:
                headers = itertools.starmap(_header, records_of(gzip.open(packed)))
                while found := list(itertools.islice(headers, 10_000)):
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names=names)

    files = spark.read.parquet(f"{path}/files").select("file")
    # As many tasks as archives, up to a number that keeps a large cluster busy.
    n_tasks = min(max(1, files.count()), 10_000)
    records = written(files.repartition(n_tasks).mapInArrow(read, HEADERS))
    responses = (records.filter("record_type = 'response'").groupBy("record_id")
                 .agg(*[F.first(c).alias(f"stored_{c}") for c in ("page_id", "payload_digest", "payload_bytes")])
                 .withColumnRenamed("record_id", "stored_id"))
    stored = records.filter("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
    visits = records.filter("record_type = 'revisit'").join(responses, F.col("refers_to_id") == F.col("stored_id"))
    return stored.unionByName(visits.select(
        "page_id", F.col("stored_payload_bytes").alias("payload_bytes"),
        F.col("stored_payload_digest").alias("payload_digest"), "record_type",
        F.col("stored_page_id").alias("refers_to")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page of ``pages`` to archives and returns what they hold."""
    path = f"{work_dir(spark)}/gridlens/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path)
