"""Session settings and the shared work folder used to materialise tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Readings carry wall-clock times without a zone. Parsing them under UTC keeps
    every local time (including the hour skipped by daylight saving in Europe)
    exactly as written before the values are turned into ``timestamp_ntz``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Readings take 15 bytes each in a shuffle, but several hundred while a task groups and sorts them.
ROWS_PER_TASK = 250_000
SHUFFLED_PER_TASK = "8m"
READ_PER_TASK = "16m"


def size_tasks(spark: SparkSession, rows: int) -> None:
    """Keep the work of a task the same size, however many ``rows`` come in.

    Shuffles get a task for every ``ROWS_PER_TASK``, and no fewer than the session asks for.
    Spark joins small ones again by their compressed size, and cuts scans by it, so both
    sizes are set low enough for rows that compress very well.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_PER_TASK)
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_PER_TASK)


def work_dir(spark: SparkSession) -> str:
    """Folder for materialised tables and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (a shared folder) as it is set, so
    that a later application finds what an earlier one has finished. Only a local
    session without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="gridlens-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")
