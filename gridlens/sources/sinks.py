"""Writers. Outputs go to fresh folders, so no existing data is ever removed.

``TableStore`` keeps each table as a series of versions under
``<root>/<table>/v=<stamp>``. A write fills a new version; readers take the
newest complete one (Spark's commit leaves ``_SUCCESS`` only after all files
are in place). A new write therefore replaces earlier output for every reader,
and a write stopped half way is simply never seen.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by=("date", "energy"),
                      files_per_partition: int = 1, spread_by=("building_id", "hour"),
                      mode: str = "errorifexists") -> None:
    """Parquet partitioned by ``by``, with about ``files_per_partition`` files per folder.

    Rows are first hash-partitioned on the folder columns plus a bucket of
    ``spread_by``, so each task writes whole folders (few files), and a large
    folder is split over ``files_per_partition`` tasks instead of one.
    """
    cols = list(by)
    if files_per_partition > 1:
        spread = [c for c in spread_by if c in df.columns]
        bucket = F.pmod(F.xxhash64(*spread), F.lit(files_per_partition))
        df = df.repartition(*cols, bucket)
    else:
        df = df.repartition(*cols)
    (df.write.mode(mode).partitionBy(*cols)
     # Tasks move their own files at commit, instead of one serial pass over
     # every folder at job commit; the written folder is new, so readers never
     # see it before the job's _SUCCESS marker.
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .parquet(path))


def write_parquet(df: DataFrame, path: str, single_file: bool = False,
                  mode: str = "errorifexists") -> None:
    """Unpartitioned Parquet; ``single_file`` only for small results."""
    (df.coalesce(1) if single_file else df).write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """UTF-8 header CSV; ``single_file`` only for small results."""
    (df.coalesce(1) if single_file else df).write.mode(mode).option("header", True).csv(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of every file at or below ``path``."""
    fs, base, _ = _fs_and_path(spark, path)
    files, found = fs.listFiles(base, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def match_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    fs, glob, _ = _fs_and_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(glob) or []]


class TableStore:
    """Named, versioned tables under one root folder (see module notes)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        fs, base, jvm = _fs_and_path(self.spark, f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    done.append(p.toString())
        return sorted(done)

    def latest(self, name: str) -> str | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def new_version(self, name: str) -> str:
        # Microsecond UTC stamps order versions by time of writing.
        now = time.time_ns() // 1000
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000)) + f"{now % 1_000_000:06d}"
        return f"{self.root}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet",
              partition_by=None, files_per_partition: int = 1,
              single_file: bool = False) -> str:
        path = self.new_version(name)
        if partition_by:
            write_partitioned(df, path, by=partition_by, files_per_partition=files_per_partition)
        elif fmt == "csv":
            write_csv(df, path, single_file=single_file)
        else:
            write_parquet(df, path, single_file=single_file)
        fs, jpath, _ = _fs_and_path(self.spark, path)
        return fs.makeQualified(jpath).toString()

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of table {name!r} under {self.root}")
        if fmt == "csv":
            reader = self.spark.read.option("header", True)
            return reader.schema(schema).csv(path) if schema else reader.csv(path)
        return self.spark.read.parquet(path)
