"""The tree of turns that conversations share from their start.

A node is a sequence of turns with which at least one conversation starts; the root is
the empty one. Where many conversations share their first turns (a system prompt, one
session forked into many), a trainer that walks the tree reads those turns once.

Turns become 256-bit digests before anything is shuffled, and a node is named by the
digest of its turns, so texts never leave their tasks. Conversations that are equal as a
whole are first collapsed into one weighted sequence with the list of conversations that
end there; all that follows works on distinct sequences. Those that others continue are
told from leaves by an anti-join. Values of whole subtrees are added up by branches: the
nodes that have the same smallest conversation form one path, and a path counts as one
number for all nodes above it.

Defined results for odd input: a null role or text is an empty one; null turn numbers come
first; turns with equal numbers are ordered by their digest; repeated rows are turns of
their own; rows without a conversation id are left out; an empty table gives an empty tree.
Columns other than the named ones are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.llm.arrays import bound_batches
from gridlens.operators.joins import written

_STEP = "depth long, node binary, parent binary, chars long, last boolean"
ROOT = b""


def _steps(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0 to its length, with the digest of the
    turns up to there. Rows without a ``key`` only say that a conversation exists."""
    order = ["conversation", F.col("key").isNotNull(), F.col("turn").asc_nulls_first(), "key"]
    rows = turns.repartition("conversation").sortWithinPartitions(*order).select("conversation", "key", "chars")
    schema = StructType([rows.schema["conversation"], *StructType.fromDDL(_STEP)])
    types = to_arrow_schema(schema)

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last step of a conversation is known only when the next one begins.
        step = None
        for batch in batches:
            done = []
            for conversation, key, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step is None or conversation != step[0]:
                    if step is not None:
                        done.append((*step, True))
                    step = conversation, 0, ROOT, None, 0
                if key is not None:
                    done.append((*step, False))
                    _, depth, node, _, _ = step
                    step = conversation, depth + 1, hashlib.sha256(node + key).digest(), node, chars
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types.types)], schema=types) if done \
                else pa.RecordBatch.from_pylist([], types)
        if step is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*step, True), types.types, strict=True)], schema=types)

    return rows.mapInArrow(chain, schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree and the lists of conversations that end at them.

    Nodes: ``node`` (digest of the turns), ``conversation`` (the smallest one that starts with
    them), ``depth``, ``parent_conversation``, ``n_conversations``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree, itself included) and ``saved_chars``: over the subtree, the
    characters of last turns that need not be read again for further conversations.

    End lists: ``node``, ``block`` and ``conversations``, ascending within and across blocks. A
    list is cut into blocks, so that one sequence may end any number of conversations.

    ``conversations`` may name further ones (column ``conversation``) that have no turns.
    """
    bound_batches(turns.sparkSession)
    said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    key = F.unhex(F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said), 256))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), key.alias("key"),
                        F.length(said[1]).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).alias("conversation")), allowMissingColumns=True)
    steps = written(_steps(rows.filter("conversation is not null")))

    ends = steps.filter("last")
    sequences = ends.groupBy("node").agg(F.min("conversation").alias("conversation"), F.count(F.lit(1)).alias("weight"))
    distinct = steps.drop("last").join(sequences.drop("node"), "conversation")
    continued = distinct.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conversation", F.lit(1).alias("leaf"))
    distinct = written(distinct.join(leaves, "conversation", "left"))
    nodes = written(distinct.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conversation").alias("conversation"), F.sum("weight").alias("n_conversations"),
        F.coalesce(F.sum("leaf"), F.lit(0)).cast("long").alias("n_leaves"))
        .withColumn("saved", (F.col("n_conversations") - 1) * F.col("chars")))

    branches = nodes.groupBy("conversation").agg(F.min("depth").alias("top"), F.sum("saved").alias("branch_saved"))
    below = (distinct.join(branches.filter("branch_saved > 0"), "conversation").filter("depth < top")
             .groupBy("node").agg(F.sum("branch_saved").alias("saved_below")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"))
    down = Window.partitionBy("conversation").orderBy(F.col("depth").desc())
    tree = (nodes.withColumn("saved", F.sum("saved").over(down)).join(below, "node", "left").join(children, "node", "left")
            .join(parents, "parent", "left")
            .select("node", "conversation", "depth", "parent_conversation", "n_conversations",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_chars")))

    lists = (written(ends.select("node", "conversation").repartitionByRange("node", "conversation")
                     .withColumn("block", F.spark_partition_id()))
             .groupBy("node", "block").agg(F.sort_array(F.collect_list("conversation")).alias("conversations")))
    return tree, lists


def list_digests(lists: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` of its list of conversations, comma-joined; blocks pass one by one."""
    rows = lists.repartition("node").sortWithinPartitions("node", "block").select("node", "conversations")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for name, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != node:
                    if node is not None:
                        done.append((node, hashed.hexdigest()))
                    node, hashed = name, hashlib.sha256()
                else:
                    hashed.update(b",")
                hashed.update(",".join(map(str, block)).encode())
            yield table(done)
        if node is not None:
            yield table([(node, hashed.hexdigest())])

    def table(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                          names=["node", "sha256"])

    return rows.mapInArrow(digest, "node binary, sha256 string")
