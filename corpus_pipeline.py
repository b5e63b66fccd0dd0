"""Builds a training corpus: quality rules, near-duplicate removal, benchmark
decontamination, source mixing and sharding, in this order.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. Between stages the documents are written to the shared work
folder, so a lost executor costs no more than a part of the running stage. The
stages return the columns of ``documents``; mixing adds how many ``copies`` of a
document the corpus holds (each is stored once), and sharding adds its shard.

Defined results for odd input: null and empty texts are rejected by the quality
rules; repeated rows count as one document after near-duplicate removal; columns of
``documents`` named like an added one, in any case, are replaced by it; an empty table
gives an empty corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, mixing, near_duplicates, quality, sharding
from gridlens.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.judge_documents(docs, labels, docs.columns).filter("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark(docs, benchmark, docs.columns).filter(F.size("spans") == 0).select("row.*")


def _besides(docs: DataFrame, *added: str) -> list[str]:
    """Columns of ``docs`` that a stage's own columns do not replace."""
    return [c for c in docs.columns if c.lower() not in added]


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples and repeats documents so that their tokens meet the target mix."""
    return mixing.mix_documents(docs, _besides(docs, "copies")).filter("sampled").select("row.*", "copies")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard that each document belongs to."""
    added = ("shard", "n_bytes", "shard_bytes")
    return sharding.assign_shards(docs, _besides(docs, *added)).select("row.*", *added)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the sharded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = f"{work_dir(spark)}/gridlens/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
