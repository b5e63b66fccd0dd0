"""Quality rules with cutoffs that are certified on labelled documents.

Each document gets a few text measures (words, symbols, repeated lines, repeated
word windows). Two fixed base rules reject very short and highly repetitive
texts. Further rules compare a measure with a cutoff. The cutoffs of a stratum are
chosen together on labelled documents so that, with probability ``1 - delta`` over
all strata, its rules as a whole reject at most ``max_false_rejection`` of its good
documents.

Everything is built from Spark SQL functions; no Python runs on the executors.

Defined results for odd input: a null text counts as an empty one (all measures
0, rejected by the base rules); repeated rows are judged one by one and alike;
an empty table gives an empty result; rows with a null stratum form a stratum of
their own; labels that are null or name no document are ignored, and a document
labelled several times counts as good only if every label says so. Without
enough labels for a certificate the rules of a stratum reject nothing. Extra columns are never
read, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import join_aggregate, materialised_aggregate, written
from gridlens.session import work_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Scores are whole numbers up to this bound, so their histograms stay small.
TOP_SCORE = 10_000


def _score(scale: int, part: str, whole: str) -> Column:
    return F.least(F.floor(scale * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(TOP_SCORE))


def rule_scores() -> dict[str, Column]:
    """Score of each rule; a document is rejected when it lies above the cutoff."""
    return {
        "repeated_words": _score(10_000, "n_repeat_words", "n_words"),
        "repeated_lines": _score(10_000, "n_dup_lines", "n_words"),
        "symbols": _score(10_000, "n_symbols", "word_chars"),
        "long_words": _score(100, "word_chars", "n_words"),
        "short_words": _score(10_000, "n_words", "word_chars"),
    }


def text_measures(text: Column | str, rows: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` columns of ``rows`` followed by the measures of ``text``.

    ``n_words``: maximal runs without ASCII white space; ``word_chars``: their
    code points; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``:
    lines holding a word that equal an earlier line; ``n_repeat_words``: words
    inside a three-word window that occurs at least twice in the text.
    """
    text = F.col(text) if isinstance(text, str) else text
    kept = F.struct(*keep).alias("kept")
    base = rows.select(kept, F.coalesce(text, F.lit("")).alias("text"))
    parts = base.select(
        "kept",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = parts.select(
        "kept", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
        .alias("hashes"))
    # Only texts that repeat a window pay for sorting their windows.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = windows.select("*", F.when(repeats, F.array_sort(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    found = ordered.select("*", F.array_sort(F.filter(F.transform("ordered", lambda x, k: F.when(
        (F.get("ordered", k - 1)["h"] == x["h"]) | (F.get("ordered", k + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("kept.*", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """The fixed rules: too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def allowed_rejections(n: Column, rate: float, delta: Column) -> Column:
    """Most false rejections among ``n`` good documents that still prove a true
    rate of at most ``rate``: the largest k with P(Binomial(n, rate) <= k) <= delta,
    or -1 if not even k = 0 proves it."""
    odds = rate / (1 - rate)
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("log_p"), F.lit(0.0).alias("below"),
                     F.lit(-1).cast("long").alias("k"))

    def step(state: Column, i: Column) -> Column:
        below = state["below"] + F.exp(state["log_p"])
        return F.struct((state["log_p"] + F.log((n - i) / (i + 1.0) * odds)).alias("log_p"),
                        below.alias("below"),
                        F.when(below <= delta, i).otherwise(state["k"]).cast("long").alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * rate)), start, step, lambda s: s["k"])


def severities(scores: DataFrame) -> DataFrame:
    """How suspicious each score is: ``severity`` by ``stratum``, ``rule`` and ``score``, low
    for scores above which there are many bad documents for each other one.

    ``scores`` has one row per document and rule. Good documents that certify the cutoffs
    (``role`` good) must not count here, or the certificate would be void.
    """
    counts = scores.groupBy("stratum", "rule", "score").agg(
        F.count_if(F.col("role") == "bad").alias("bad"), F.count_if(F.col("role") == "other").alias("other"))
    # At most TOP_SCORE + 1 rows per stratum and rule, whatever the number of documents.
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("score"))
    cost = (F.sum("other").over(above) + 1) / (F.sum("bad").over(above) + 1)
    # Only scores of bad documents can be cutoffs: lower ones would reject no more of them.
    lowest = F.min(F.when(F.col("bad") > 0, F.col("cost"))).over(rule.orderBy("score"))
    return counts.withColumn("cost", cost).select(
        "stratum", "rule", "score", F.coalesce(lowest, F.lit(float("inf"))).alias("severity"))


def certified_cutoffs(measured: DataFrame, max_false_rejection: float = 0.01, delta: float = 0.05,
                      good_worth: float = 20.0) -> DataFrame:
    """One row per stratum with the cutoff of each rule; strata without a certificate are absent.

    ``measured`` holds ``key``, ``stratum``, the measures and ``good`` (null: no label). A
    document is as severe as its most severe score, so a single level sets the cutoffs of all
    rules. Levels are tested from the strictest on and testing stops at the first one at which
    the rules together reject more good documents than the exact binomial bound allows. Such an
    ordered sequence needs no correction, so ``delta`` is shared among strata only. Of the
    certified levels the one is taken that rejects most bad documents, each good one counting
    ``good_worth`` times as much.

    What is severe is learned from bad and unlabelled documents. Where fewer are unlabelled
    than are labelled good, a quarter of the good ones serve for this instead of for the test.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), score.alias("score")) for name, score in rule_scores().items()])
    sizes = measured.groupBy(F.col("stratum").alias("of")).agg(
        (F.count_if(F.col("good").isNull()) < F.count_if("good")).alias("few_unlabelled"))
    lent = F.col("few_unlabelled") & (F.pmod(F.xxhash64("key"), F.lit(4)) == 0)
    role = F.when(~F.col("good"), "bad").when(F.col("good") & ~lent, "good").otherwise("other")
    scored = join_aggregate(measured, sizes, F.col("stratum").eqNullSafe(F.col("of"))).select(
        "key", "stratum", role.alias("role"), rules.alias("rules"))
    by_rule = scored.select("*", F.inline("rules"))
    severity = written(severities(by_rule))

    lookup = materialised_aggregate(severity.select(F.col("stratum").alias("of"), F.col("rule").alias("by"), F.col("score").alias("at"), "severity"))
    tested = by_rule.filter("role <> 'other'").join(
        lookup, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("rule") == F.col("by")) & (F.col("score") == F.col("at")))
    # Repeated rows fall into one group and count as often as they occur.
    documents = tested.groupBy("key", "stratum", "role", "rules").agg(
        F.min("severity").alias("severity"), (F.count(F.lit(1)) / len(rule_scores())).cast("long").alias("n"))
    levels = written(documents.groupBy("stratum", "severity").agg(
        *[F.coalesce(F.sum(F.when(F.col("role") == r, F.col("n"))), F.lit(0)).alias(r) for r in ("good", "bad")]))
    strata = levels.groupBy(F.col("stratum").alias("of")).agg(F.sum("good").alias("n")).filter("n > 0")
    limits = strata.crossJoin(F.broadcast(strata.agg(F.count(F.lit(1)).alias("n_tests")))).select(
        "of", allowed_rejections(F.col("n"), max_false_rejection, delta / F.col("n_tests")).alias("allowed"))
    upto = Window.partitionBy("stratum").orderBy("severity")
    rejected = levels.select("stratum", "severity", F.sum("good").over(upto).alias("good"), F.sum("bad").over(upto).alias("bad"))
    gain = F.col("bad") - good_worth * F.col("good")
    level = (rejected.join(limits, F.col("stratum").eqNullSafe(F.col("of"))).filter((F.col("good") <= F.col("allowed")) & (gain > 0))
             .groupBy("of").agg(F.max_by("severity", F.struct(gain, -F.col("severity"))).alias("level")))
    passing = F.max(F.when(F.col("severity") > F.col("level"), F.col("score")))
    return (severity.join(level, F.col("stratum").eqNullSafe(F.col("of"))).groupBy("stratum")
            .pivot("rule", list(rule_scores())).agg(F.coalesce(passing, F.lit(-1))))


def judge_documents(docs: DataFrame, labels: DataFrame, columns: list[str], key: str = "doc_id",
                    text: str = "text", stratum: str = "lang", **limits: float) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``row`` (a struct of the given ``columns``), the measures,
    ``base_failed`` and ``kept``. ``labels`` holds ``key`` and ``quality`` (1: good).
    The measures are written to the shared work folder once; the cutoffs and the
    verdicts both start from that table.
    """
    path = f"{work_dir(docs.sparkSession)}/gridlens/quality/{uuid.uuid4().hex}"
    text_measures(text, docs, F.struct(*columns).alias("row"), F.col(key).alias("key"),
                  F.col(stratum).alias("stratum")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path).withColumn("base_failed", base_failed())
    known = (labels.filter(F.col("quality").isNotNull()).groupBy(F.col(key).alias("key"))
             .agg((F.min("quality") == 1).alias("good")))
    judged = measured.filter(~F.col("base_failed")).drop("row").join(known, "key", "left")
    cutoffs = certified_cutoffs(judged, **limits).withColumnRenamed("stratum", "of")
    judged = join_aggregate(measured, cutoffs, F.col("stratum").eqNullSafe(F.col("of")))
    passed = [F.coalesce(score <= F.col(rule), F.lit(True)) for rule, score in rule_scores().items()]
    kept = ~F.col("base_failed")
    for ok in passed:
        kept = kept & ok
    return judged.select("row", *MEASURES, "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document in ``documents``, with cutoffs
    certified on ``labels`` for each language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_documents(docs, labels, ["doc_id"]).select("row.*", *MEASURES, "base_failed", "kept")
