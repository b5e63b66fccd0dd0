"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every (source, language, topic) cell are summed once. Raking then
finds one factor per source, language and topic so that the weighted tokens meet
all three target marginals, and documents are dropped or repeated in proportion to
the product of their factors, so that the mix has a stated number of tokens. Each sweep is an aggregation over the
cells; only the sums per language and topic, whose number is checked, reach the
driver.

Defined results for odd input: null texts have no tokens; documents without tokens
do not bear on the mix and are kept once; a null source, language
or topic is a category like any other; documents with equal ids share one draw; an empty table gives an empty result. Where empty cells make
the targets unreachable, the last sweep's factors hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridlens.operators.joins import join_aggregate
from gridlens.session import work_dir

#: Most (language, topic) pairs whose sums may reach the driver.
MAX_PAIRS = 100_000


def topic_of(text: Column | str) -> Column:
    """A coarse topic from marks in the text: ``contact`` (mail addresses),
    ``legal`` (licence and copyright lines), ``code`` (braces or assignments),
    ``figures`` (many numbers), else ``prose``."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.when(text.contains("@"), "contact")
            .when(text.contains("opyright") | text.contains("icense"), "legal")
            .when(text.contains("{") | text.contains(" = "), "code")
            .when(text.rlike(r"[0-9]{4}[^0-9]+[0-9]{4}"), "figures").otherwise("prose"))


def _tempered(totals: dict, power: float) -> dict:
    """Shares of the totals raised to ``power``, summing to 1: below 1 it lifts small categories."""
    raised = {k: v ** power for k, v in totals.items() if v > 0}
    whole = sum(raised.values())
    return {k: v / whole for k, v in raised.items()}


def _stated(weights: dict, totals: dict) -> dict:
    """Shares in proportion to stated weights, of the categories that have tokens."""
    found = {k: float(v) for k, v in weights.items() if totals.get(k, 0) > 0}
    return {k: v / sum(found.values()) for k, v in found.items()}


def rake(cells: DataFrame, power: float = 0.9, tolerance: float = 1e-4, max_sweeps: int = 25,
         targets: dict[str, dict] | None = None) -> DataFrame:
    """``cells`` (``source``, ``lang``, ``topic``, ``tokens``) with a ``weight`` each.

    ``targets`` may state the weights of the sources, languages and topics, such as
    ``{"lang": {"en": 3, "fr": 1}}``; what a stated margin does not name is left out of the
    mix. Where a margin is not stated, the target share of each category is its present
    share raised to ``power``. Targets are scaled to sum to 1 over what is present.
    """
    targets = targets or {}
    by_source = Window.partitionBy("source")
    cells = cells.withColumn("source_tokens", F.sum("tokens").over(by_source))
    pairs = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).limit(MAX_PAIRS + 1).collect()
    if len(pairs) > MAX_PAIRS:
        raise ValueError(f"more than {MAX_PAIRS} pairs of language and topic")
    sums = {(r["lang"], r["topic"]): float(r["tokens"]) for r in pairs}
    if "source" in targets:
        stated = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in targets["source"].items()], "of_source string, share double")
        cells = cells.join(F.broadcast(stated), F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
        cells = cells.withColumn("share", F.when(F.col("source_tokens") > 0, F.col("share")).otherwise(0.0))
    else:
        cells = cells.withColumn("share", F.pow(F.col("source_tokens").cast("double"), F.lit(power)))
    whole = cells.dropDuplicates(["source"]).agg(F.sum("share")).first()[0]
    if not whole:
        return cells.select("source", "lang", "topic", "tokens", F.lit(0.0 if any(sums.values()) else 1.0).alias("weight"))
    target = [_stated(targets[name], _margin(sums, i)) if name in targets else _tempered(_margin(sums, i), power)
              for i, name in enumerate(("lang", "topic"))]
    factors = [dict.fromkeys(t, 1.0) for t in target]
    weighted = None
    for _ in range(max_sweeps):
        table = cells.sparkSession.createDataFrame(
            [(l, t, factors[0].get(l, 0.0) * factors[1].get(t, 0.0)) for l, t in sums],
            "of_lang string, of_topic string, factor double")
        share = F.coalesce("share", F.lit(0.0)) / whole
        weighted = (cells.join(F.broadcast(table), F.col("lang").eqNullSafe(F.col("of_lang"))
                               & F.col("topic").eqNullSafe(F.col("of_topic")))
                    .withColumn("mass", F.sum(F.col("tokens") * F.col("factor")).over(by_source))
                    .withColumn("weight", F.when(F.col("mass") > 0, F.col("factor") * share / F.col("mass"))
                                .otherwise(0.0)))
        now = {(r[0], r[1]): r[2] for r in weighted.groupBy("lang", "topic")
               .agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        gap = max(abs(have - target[i].get(k, 0.0)) for i in (0, 1) for k, have in _margin(now, i).items())
        if gap <= tolerance:
            break
        for i in (0, 1):  # rake the pairs in turn; the sources follow in the next sweep
            for k, have in _margin(now, i).items():
                step = target[i].get(k, 0.0) / have if have > 0 else 0.0
                factors[i][k] = factors[i].get(k, 0.0) * step
                now = {p: v * step if p[i] == k else v for p, v in now.items()}
    return weighted.select("source", "lang", "topic", "tokens", "weight")


def _margin(sums: dict, axis: int) -> dict:
    out: dict = {}
    for pair, value in sums.items():
        out[pair[axis]] = out.get(pair[axis], 0.0) + value
    return out


def mix_documents(docs: DataFrame, columns: list[str], topic: Column | None = None, key: str = "doc_id",
                  text: str = "text", source: str = "source", lang: str = "lang", power: float = 0.9,
                  seed: int = 17, budget: int | None = None, targets: dict[str, dict] | None = None) -> DataFrame:
    """``row`` (a struct of ``columns``) of every document with ``n_tokens``,
    ``topic``, ``weight`` (share of the mix per token), ``probability`` (of being
    in the mix), ``sampled`` and ``copies`` (how often the mix holds it).

    ``targets`` states the wanted weights per ``source``, ``lang`` and ``topic`` (see
    :func:`rake`). The mix is expected to have ``budget`` tokens, by default as many as ``docs``.
    Its weight times the budget says how often a document is due: the whole part
    for certain, the rest by a draw. The draw hashes the document's key, so a
    repeated task draws the same.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/gridlens/mixing/{uuid.uuid4().hex}"
    topic = topic_of(F.coalesce(F.col(text), F.lit(""))) if topic is None else topic
    (docs.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                 F.col(lang).alias("lang"), topic.alias("topic"),
                 F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    cells_path = f"{path}-cells"
    (rows.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("tokens")).write.parquet(cells_path))
    cells = spark.read.parquet(cells_path)
    if budget is None:
        budget = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = rake(cells, power, targets=targets)
    names = {"source": "of_source", "lang": "of_lang", "topic": "of_topic"}
    cells = cells.drop("tokens").withColumnsRenamed(names)
    mixed = join_aggregate(rows, cells, [F.col(a).eqNullSafe(F.col(b)) for a, b in names.items()])
    draw = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 40)) / float(1 << 40)
    due = F.when(F.col("n_tokens") > 0, F.col("weight") * F.lit(float(budget))).otherwise(1.0)
    copies = F.floor(due) + (draw < due - F.floor(due)).cast("long")
    return mixed.select("row", "n_tokens", "topic", "weight", F.least(due, F.lit(1.0)).alias("probability"),
                        (copies > 0).alias("sampled"), copies.alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight, probability and copies of every document in ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_documents(docs, ["doc_id"]).select("row.*", "n_tokens", "topic", "weight", "probability", "sampled", "copies")
