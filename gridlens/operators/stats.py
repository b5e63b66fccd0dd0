"""Statistics over the enriched table: z-scores, quantiles, fits, correlations,
densities and binned distributions, all as distributed aggregations.

Exact quantiles rank the counts of distinct values, range by range, so that no
task has to hold all values of a group.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import join_aggregate, written

FEATURES = ("electricite", "gaz", "eau", "temperature", "humidity", "solar", "wind",
            "area_m2", "occupants", "year_built")


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL for fewer than
    two rows or a constant side (no error)."""
    xc = F.col(x).cast("double") if isinstance(x, str) else x
    yc = F.col(y).cast("double") if isinstance(y, str) else y
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))


def add_zscore(df: DataFrame, col: str = "consumption", by: str = "building_id",
               name: str = "zscore") -> DataFrame:
    """(x - group mean) / group sample std over all rows of the group; NULL for a
    constant or one-row group.

    Group statistics are aggregated (partial aggregation absorbs a hot group)
    and joined back, instead of a window that would hold a whole group in one task.
    """
    stats = df.groupBy(by).agg(F.avg(col).alias("_mean"), F.stddev_samp(col).alias("_std"))
    out = join_aggregate(df, stats, by)
    z = F.when(F.col("_std") != 0, (F.col(col) - F.col("_mean")) / F.col("_std"))
    return out.select("*", z.alias(name)).drop("_mean", "_std")


def value_counts(df: DataFrame, by, col: str) -> DataFrame:
    """(group, value, _c) counts of non-NULL values: the input of exact quantiles.

    Shuffled on (group, value), so each distinct value is counted in one task
    and a later per-group merge holds each distinct value once.
    """
    by = [by] if isinstance(by, str) else list(by)
    return (df.filter(F.col(col).isNotNull()).groupBy(*by, col)
            .agg(F.count("*").alias("_c")))


def exact_percentiles(df: DataFrame, by, col: str, percentages) -> DataFrame:
    """Exact quantiles (linear interpolation at p*(n-1)) per group, as an array column
    ``_q``, plus the count ``n``.

    Value counts are dealt out by ranges of values. The number of rows in the
    ranges before gives each range its first rank.
    """
    by = [by] if isinstance(by, str) else list(by)
    counts = written(value_counts(df, by, col).repartitionByRange(*by, col)
                     .withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy(*by, "_part").agg(F.sum("_c").alias("_rows"))
             .select(*[F.col(c).alias(f"_of_{c}") for c in (*by, "_part")], F.sum("_rows").over(group).alias("n"),
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*by, "_part")])
    end = F.col("_before") + F.sum("_c").over(Window.partitionBy(*by, "_part").orderBy(col))
    ranks = counts.join(parts, same).select(*by, "n", "_c", F.col(col).cast("double").alias("_v"), end.alias("_end"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")), F.col("_v")))

    quantiles = []
    for p in percentages:
        at = F.lit(float(p)) * (F.col("n") - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        quantiles.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    return ranks.groupBy(*by, "n").agg(F.array(*quantiles).alias("_q"))


def box_summary(df: DataFrame, col: str = "consumption", by: str = "building_type") -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier count per group."""
    rows = df.filter(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, col)
    q = (exact_percentiles(rows, by, col, [0.25, 0.5, 0.75])
         .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    q = q.select("*", (F.col("q3") - F.col("q1")).alias("_iqr"))
    q = q.select("*", (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo"),
                 (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi"))
    v = F.col(col)
    whiskers = (join_aggregate(rows, q, by, "inner")
                .groupBy(by).agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                                 F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                                 F.count_if((v < F.col("_lo")) | (v > F.col("_hi")))
                                 .alias("outliers")))
    return (q.join(whiskers, by)
            .select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"))


def linear_fit_curve(df: DataFrame, x: str, y: str, points: int = 200) -> DataFrame:
    """Least-squares line of y on x evaluated at ``points`` evenly spaced x values
    from min to max; no rows for fewer than two points or a constant x."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = rows.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                   F.min(x).alias("_min"), F.max(x).alias("_max"), F.count("*").alias("_n"))
    fit = fit.filter((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xv = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    return grid.select("point", xv.alias(x), (F.col("slope") * xv + F.col("intercept"))
                       .alias("fitted"), "slope", "intercept")


def pairwise_moments(df: DataFrame, cols) -> DataFrame:
    """Counts, sums and sums of products of all column pairs, by which columns have a value.

    A row adds to one group, that of its non-NULL columns (``present``, a bit per column), so
    one pass with one small state per task covers every pair and no row is repeated. Values
    are taken relative to each column's mean, which keeps the sums well conditioned.
    """
    cols = list(cols)
    rows = written(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    middle = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in cols]).first()
    shifted = {c: F.coalesce(F.col(c) - F.lit(middle[c]), F.lit(0.0)) for c in cols}
    present = reduce(lambda a, b: a + b, [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(cols)])
    moments = [f(c).alias(f"{f.__name__}_{c}") for c in cols for f in (F.min, F.max)]
    moments += [F.sum(f"_{c}").alias(f"sum_{c}") for c in cols]
    moments += [F.sum(F.col(f"_{a}") * F.col(f"_{b}")).alias(f"{a}*{b}") for i, a in enumerate(cols) for b in cols[i:]]
    return (rows.select("*", present.alias("present"), *[v.alias(f"_{c}") for c, v in shifted.items()])
            .groupBy("present").agg(F.count(F.lit(1)).alias("n"), *moments))


def correlation_matrix(df: DataFrame, cols=FEATURES, decimals: int = 2) -> DataFrame:
    """All ordered pairs (var1, var2) with pairwise-complete Pearson correlation,
    rounded half to even; NULL for fewer than two rows or a constant side."""
    cols = list(cols)
    entries = ", ".join(
        f"struct('{a}' as var1, '{b}' as var2, {1 << i | 1 << j} as both, `min_{a}` as lo_x, `max_{a}` as hi_x, `min_{b}` as lo_y, "
        f"`max_{b}` as hi_y, `sum_{a}` as x, `sum_{b}` as y, `{a}*{a}` as xx, `{b}*{b}` as yy, `{a}*{b}` as xy)"
        for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j)
    # One row per combination of present columns is left here.
    pairs = pairwise_moments(df, cols).selectExpr("present", "n", f"inline(array({entries}))")
    n, x, y, xx, yy, xy = (F.sum(F.when(F.col("present").bitwiseAND(F.col("both")) == F.col("both"), F.col(c)))
                           for c in ("n", "x", "y", "xx", "yy", "xy"))
    whole = F.col("present").bitwiseAND(F.col("both")) == F.col("both")
    varies = reduce(lambda a, b: a & b, [F.min(F.when(whole, F.col(f"lo_{s}"))) < F.max(F.when(whole, F.col(f"hi_{s}"))) for s in "xy"])
    r = pairs.groupBy("var1", "var2").agg(
        F.when(varies, F.try_divide(xy - x * y / n, F.sqrt((xx - x * x / n) * (yy - y * y / n)))).alias("correlation"))
    mirrored = r.filter(F.col("var1") != F.col("var2")).select(
        F.col("var2").alias("var1"), F.col("var1").alias("var2"), "correlation")
    return r.unionByName(mirrored).select("var1", "var2", F.bround("correlation", decimals).alias("correlation"))


def strong_correlations(matrix: DataFrame, threshold: float = 0.5) -> DataFrame:
    from gridlens.operators.summaries import ranked

    strong = matrix.filter((F.col("var1") != F.col("var2")) & F.col("correlation").isNotNull()
                           & (F.abs("correlation") >= threshold))
    return ranked(strong, [F.col("correlation").desc(), F.col("var1"), F.col("var2")])


def pair_correlations(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Unrounded correlation and complete-row count for named (x, y) pairs."""
    aggs = []
    for name, (x, y) in pairs.items():
        aggs += [pearson(x, y).alias(f"r_{name}"), F.regr_count(y, x).alias(f"n_{name}")]
    row = df.agg(*aggs)
    entries = ", ".join(f"struct('{n}' as pair, `r_{n}` as correlation, `n_{n}` as rows)"
                        for n in pairs)
    return row.selectExpr(f"inline(array({entries}))")


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of x in [lo, hi] (the top edge in the last bin),
    corrected against the edges lo + i * (hi - lo) / bins."""
    width = (hi - lo) / F.lit(bins)
    idx = F.floor((x - lo) / width).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
    edge = lo + idx * width
    idx = F.when(x < edge, idx - 1).otherwise(idx)
    nxt = lo + (idx + 1) * width
    idx = F.when((x >= nxt) & (idx < bins - 1), idx + 1).otherwise(idx)
    return idx + 1


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram from min to max: (bin, lo, hi, rows), all bins present.
    Bin i holds lo <= x < hi, the last also its hi; a constant column lands in the last bin."""
    v = df.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    rng = v.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    grid = grid.select("bin", (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
                       F.when(F.col("bin") == bins, F.col("_hi"))
                       .otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(bins)).otherwise(
        _bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
    counts = v.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count("*").alias("rows"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def regression_with_marginals(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Least-squares fit of y on x (slope, intercept, r, n) plus histograms of both."""
    fit = df.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                 pearson(x, y).alias("r"), F.count("*").alias("n"))
    head = fit.select(F.lit("fit").alias("part"), F.lit(None).cast("int").alias("bin"),
                      F.lit(None).cast("double").alias("lo"),
                      F.lit(None).cast("double").alias("hi"),
                      F.lit(None).cast("long").alias("rows"))
    parts = [head] + [histogram(df, v, bins).select(F.lit(v).alias("part"), "*") for v in (x, y)]
    return (reduce(DataFrame.unionByName, parts).crossJoin(F.broadcast(fit))
            .select("part", "bin", "lo", "hi", "rows", "slope", "intercept", "r", "n"))


def kernel_density(df: DataFrame, col: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced x from min to
    max, with Scott's bandwidth h = s * n^(-1/5).

    Values are first reduced to (value, count) pairs, so the work is bounded by
    the distinct values times the grid size, not by the rows.
    """
    rows = df.filter(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, col)
    stats = rows.groupBy(by).agg(F.count("*").alias("_n"), F.stddev_samp(col).alias("_s"),
                                 F.min(col).alias("_min"), F.max(col).alias("_max"))
    stats = stats.select("*", (F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))).alias("_h"))
    ok = stats.filter(F.col("_h").isNotNull() & (F.col("_h") > 0))
    degenerate = stats.filter(F.col("_h").isNull() | (F.col("_h") <= 0)).select(
        by, F.lit(0).alias("point"), F.col("_min").cast("double").alias("x"),
        F.lit(None).cast("double").alias("density"))
    grid = ok.select(by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
                     .alias("point"), "_min", "_max")
    grid = grid.select(by, "_n", "_h", "point",
                       (F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min"))
                        / F.lit(points - 1)).alias("x"))
    values = value_counts(rows, by, col)
    u = (F.col("x") - F.col(col)) / F.col("_h")
    dens = (join_aggregate(values, grid, by, "inner")
            .groupBy(by, "point", "x", "_n", "_h")
            .agg(F.sum(F.col("_c") * F.exp(-u * u / 2)).alias("_k"))
            .select(by, "point", "x",
                    (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
                    .alias("density")))
    return dens.unionByName(degenerate)


def pair_distribution(df: DataFrame, cols, by: str, bins: int = 20) -> DataFrame:
    """2-D bin counts of each column pair per group, over rows with all columns
    non-NULL. Bins span each column's min to max over those rows; a constant
    column puts everything in bin 1."""
    cols = list(cols)
    rows = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    rng = rows.agg(*[f(c).alias(f"_{f.__name__}_{c}") for c in cols for f in (F.min, F.max)])
    binned = rows.crossJoin(F.broadcast(rng))
    bcols = []
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        bcols.append(F.when(hi == lo, F.lit(1)).otherwise(_bin_index(F.col(c), lo, hi, bins))
                     .alias(f"_b_{c}"))
    binned = binned.select(by, *bcols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = ", ".join(f"struct('{a}' as var_x, '{b}' as var_y, `_b_{a}` as bin_x, "
                        f"`_b_{b}` as bin_y)" for a, b in pairs)
    return (binned.selectExpr(by, f"inline(array({entries}))")
            .groupBy(by, "var_x", "var_y", "bin_x", "bin_y").agg(F.count("*").alias("rows")))
