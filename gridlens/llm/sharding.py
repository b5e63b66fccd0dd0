"""Sharding by extendible hashing: every shard fits a byte limit.

Rows hash to 60 bits. The directory starts with one bucket per shortest hash
prefix; only buckets above the limit split on another bit, until all fit. Sizes
are summed per prefix before anything is shuffled, so the work that follows the
first pass depends on the number of shards, not of rows. Everything is built
from Spark SQL functions.

Defined results for odd input: null texts weigh 0 bytes; rows with equal keys but
different texts hash apart; rows equal in key and text cannot be told apart by
any hash, so where they alone exceed the limit they are counted and dealt out by
number; a single row above the limit gets a shard of its own; an empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.joins import materialised_aggregate
from gridlens.session import work_dir

HASH_BITS = 60
#: Bits examined in one pass over the sizes; longer prefixes take further passes.
BITS_PER_PASS = 12


def directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Shards as (``depth``, ``prefix``, ``shard_bytes``, ``shard_rows``), from rows
    with ``hashed`` and ``n_bytes``.

    A shard is a bucket that fits the limit while the bucket one bit shorter does
    not. Buckets still too large at the end of a pass go on to the next one; at
    full depth they hold rows of a single hash and end as they are.
    """
    spark, shards, done = sizes.sparkSession, None, 0
    while True:
        last = min(done + BITS_PER_PASS, HASH_BITS)
        leaves = (sizes.groupBy(F.shiftright("hashed", HASH_BITS - last).alias("leaf"))
                  .agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")))
        path = f"{work_dir(spark)}/gridlens/shards/{uuid.uuid4().hex}"
        (leaves.select("*", F.explode(F.sequence(F.lit(done), F.lit(last))).alias("depth"))
         .groupBy("depth", F.expr(f"shiftright(leaf, {last} - depth)").alias("prefix"))
         .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
         .write.parquet(path))
        buckets = spark.read.parquet(path)
        large = buckets.filter(F.col("shard_bytes") > max_bytes)
        fits = buckets.filter((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == HASH_BITS))
        split = large.select((F.col("depth") + 1).alias("below"), F.col("prefix").alias("parent"))
        found = fits.join(split, (F.col("depth") == F.col("below"))
                          & (F.shiftright("prefix", 1) == F.col("parent")), "left_semi")
        if done == 0:
            found = found.unionByName(fits.filter("depth = 0"))
        shards = found if shards is None else shards.unionByName(found)
        rest = large.filter(F.col("depth") == last).select(F.col("prefix").alias("open"))
        if last == HASH_BITS or rest.isEmpty():
            return shards
        sizes = sizes.join(rest, F.shiftright("hashed", HASH_BITS - last) == F.col("open"), "left_semi")
        done = last


def assign_shards(docs: DataFrame, columns: list[str], max_bytes: int = 64 << 20, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``row`` (a struct of ``columns``) of every document with its ``shard``,
    ``n_bytes`` (UTF-8 bytes of the text) and ``shard_bytes``.

    ``shard`` spells the bits of the shard's hash prefix after an ``s``; where
    equal rows were dealt out by number, ``-`` and that number follow.
    """
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.shiftrightunsigned(F.xxhash64(key, F.xxhash64(text)), 64 - HASH_BITS).alias("hashed"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    shards = materialised_aggregate(directory(rows.drop("row"), max_bytes))
    first = shards.agg(F.min("depth"), F.max(F.struct(F.col("depth") == HASH_BITS, F.col("shard_bytes") > max_bytes,
                                                      F.col("shard_rows") > 1))).first()
    shortest = first[0] or 0
    # Every shard lies within one prefix of the shortest depth: an equality join, refined by the shard's own bits.
    placed = rows.join(
        shards, (F.shiftright("hashed", HASH_BITS - shortest) == F.expr(f"shiftright(prefix, depth - {shortest})"))
        & (F.expr(f"shiftright(hashed, {HASH_BITS} - depth)") == F.col("prefix")))
    placed = placed.withColumn("shard", F.concat(F.lit("s"), F.when(
        F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise("")))
    result = ["row", "shard", "n_bytes", "shard_bytes"]
    if not first[1] or not all(first[1]):
        return placed.select(*result)
    equal = (F.col("depth") == HASH_BITS) & (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    per_shard = F.greatest(F.lit(1), F.floor(max_bytes / F.greatest("n_bytes", F.lit(1))))
    dealt = (placed.filter(equal).groupBy("row", "shard", "n_bytes").agg(F.count(F.lit(1)).alias("copies"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("number"))
             .withColumn("part", F.floor(F.col("number") / per_shard))
             .select("row", F.concat_ws("-", "shard", F.hex(F.xxhash64("row")), "part").alias("shard"), "n_bytes",
                     (F.col("n_bytes") * F.least(per_shard, F.col("copies") - F.col("part") * per_shard))
                     .alias("shard_bytes")))
    return placed.filter(~equal).select(*result).unionByName(dealt)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document in ``documents``, at 64 MB of text a shard."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, ["doc_id"]).select("row.*", "shard", "n_bytes", "shard_bytes")
