"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node first points its larger
    neighbours, then its smaller ones, at the smallest node it knows. The number of
    rounds grows with the logarithm of the size of a component. Minima are
    pre-aggregated and joined back, so a node with very many edges is no hot group.
    """
    spark = edges.sparkSession
    root = f"{work_dir(spark)}/gridlens/components/{uuid.uuid4().hex}"
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, number = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "of")
        large = (both.filter("b > a").join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.filter("of <> low").select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
        small = (large.join(lowest, F.col("a") == F.col("of")).filter("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct())
        small.write.parquet(f"{root}/{number}")
        edges = spark.read.parquet(f"{root}/{number}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, number = state, number + 1
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
