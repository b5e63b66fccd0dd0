"""Summary tables of the enriched fact table.

Consumption has two decimals and cost three, so sums are taken over whole cents
or thousandths: totals are exact and independent of partitioning. Rankings run
only on already-aggregated rows (buildings, municipalities, ratings), whose
number does not grow with the readings.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import season
from gridlens.functions.ratings import RATINGS, rating_reference
from gridlens.functions.rounding import cents, round_ratio, to_scaled
from gridlens.operators.joins import complete_domain, written
from gridlens.schemas import ENERGIES


def total(col: str = "consumption", scale: int = 2) -> Column:
    """Exact sum of a column with ``scale`` decimals, as a double; NULL if all NULL."""
    return to_scaled(F.sum(cents(col, scale)), scale)


def mean_rounded(col: str = "consumption", scale: int = 2, decimals: int = 2,
                 mode: str = "half_even") -> Column:
    """Exact mean of a ``scale``-decimal column rounded to ``decimals``."""
    s = F.sum(cents(col, scale))
    n = F.count(col) * F.lit(10 ** (scale - decimals))
    return to_scaled(round_ratio(s, n, mode), decimals)


def non_null(df: DataFrame, *cols) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def ranked(df: DataFrame, order, k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1.. in ``order``; with ``k`` keep the first k (a top-k, planned
    as a take-ordered). Use only on aggregated tables of bounded size; see :func:`ranked_all`."""
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.select("*", F.row_number().over(Window.orderBy(*order)).alias(name))


def ranked_all(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Number rows 1.. in ``order``, however many there are.

    Rows are dealt out by ranges of the order and numbered within each range; the counts
    of the ranges before, one number per task, make these the ranks of the whole.
    """
    rows = written(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted((r._part, r.n) for r in rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    before = accumulate((n for _, n in counts), initial=0)
    starts = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "_part int, _before long")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (rows.withColumn(name, place).join(F.broadcast(starts), "_part")
            .select(*df.columns, (F.col("_before") + F.col(name)).cast("int").alias(name)))


def segment_stats(e: DataFrame) -> DataFrame:
    """Mean and total consumption and total cost per energy, type and municipality
    (half to even, 2 decimals, from exact values)."""
    return (non_null(e, "energy", "building_type", "municipality")
            .groupBy("energy", "building_type", "municipality")
            .agg(mean_rounded("consumption").alias("mean_consumption"),
                 to_scaled(round_ratio(F.sum(cents("consumption")), F.lit(1), "half_even"), 2)
                 .alias("total_consumption"),
                 F.coalesce(to_scaled(round_ratio(F.sum(cents("cost", 3)), F.lit(10),
                                                  "half_even"), 2), F.lit(0.0))
                 .alias("total_cost")))


def building_totals(e: DataFrame) -> DataFrame:
    keys = ("building_id", "name", "building_type", "municipality")
    return non_null(e, *keys).groupBy(*keys).agg(total().alias("total"))


def top_consumers(totals: DataFrame, k: int = 10) -> DataFrame:
    r = ranked(totals, [F.col("total").desc(), F.col("building_id").asc()], k)
    return r.select("rank", "building_id", "name", "building_type", "municipality", "total")


def bottom_consumers(totals: DataFrame, k: int = 10) -> DataFrame:
    low = totals.orderBy(F.col("total").asc(), F.col("building_id").asc()).limit(k)
    r = ranked(low, [F.col("total").desc(), F.col("building_id").asc()])
    return r.select("rank", "building_id", "name", "building_type", "municipality", "total")


def totals_by_rating(e: DataFrame) -> DataFrame:
    t = (non_null(e, "rating").groupBy("rating")
         .agg(to_scaled(round_ratio(F.sum(cents("consumption")), F.lit(1), "half_even"), 2)
              .alias("total")))
    return ranked(t, [F.col("total").desc(), F.col("rating").asc()])


def monthly_trend(e: DataFrame) -> DataFrame:
    return e.groupBy(F.trunc("date", "month").alias("month")).agg(total().alias("total"))


def seasonal_mean(e: DataFrame) -> DataFrame:
    """Mean consumption per season of each row's own date."""
    return (e.select(season("date").alias("season"), "consumption")
            .filter(F.col("season").isNotNull())
            .groupBy("season").agg(mean_rounded("consumption").alias("mean")))


def rating_comparison(e: DataFrame, scale: dict | None = None) -> DataFrame:
    rows = non_null(e, "rating").select(
        "rating", "per_m2", rating_reference("rating", scale).alias("rating_ref"))
    return (rows.groupBy("rating").agg(
        mean_rounded("per_m2", scale=3).alias("mean_per_m2"),
        F.bround(F.avg(F.when(F.col("per_m2").isNotNull(), F.col("rating_ref"))), 2)
        .alias("mean_rating_ref")))


def daily_totals_by_energy(e: DataFrame, energies=ENERGIES) -> DataFrame:
    return e.groupBy("date").pivot("energy", list(energies)).agg(total())


def load_profile(e: DataFrame) -> DataFrame:
    """Mean consumption by hour of day and weekday (Monday 0) of the reading's date."""
    return (e.groupBy("hour", F.weekday("date").alias("weekday"))
            .agg(F.avg("consumption").alias("mean")))


def monthly_by_municipality(e: DataFrame) -> DataFrame:
    return (non_null(e, "municipality")
            .groupBy("municipality", F.trunc("date", "month").alias("month"))
            .agg(total().alias("total")))


def top_municipality_trends(monthly: DataFrame, k: int = 6) -> DataFrame:
    overall = monthly.groupBy("municipality").agg(total("total").alias("_all"))
    top = ranked(overall, [F.col("_all").desc(), F.col("municipality").asc()], k)
    return (monthly.join(F.broadcast(top.select("municipality", "rank")), "municipality")
            .select("municipality", "month", "total", "rank"))


def daily_by_building(e: DataFrame) -> DataFrame:
    keys = ("building_id", "name", "building_type", "municipality", "area_m2")
    return (non_null(e, *keys).groupBy(*keys, "date")
            .agg(total().alias("daily_total")))


def energy_pivot_with_attributes(e: DataFrame, energies=ENERGIES) -> DataFrame:
    """Mean consumption per energy side by side, per building-hour and attributes."""
    keys = ["building_id", "ts_h", "season", "building_type", "municipality",
            "area_m2", "occupants", "year_built", "rating"]
    rows = e.withColumn("season", season("date"))
    return non_null(rows, *keys).groupBy(*keys).agg(*mean_per_energy(energies))


def mean_per_energy(energies=ENERGIES) -> list[Column]:
    """Mean consumption per energy in one aggregation, where a pivot would shuffle all rows twice."""
    return [F.avg(F.when(F.col("energy") == x, F.col("consumption"))).alias(x) for x in energies]


def hourly_feature_table(e: DataFrame, energies=ENERGIES) -> DataFrame:
    """One row per building and hour: mean consumption per energy, weather and attributes."""
    same = [F.max(c).alias(c) for c in ("temperature", "humidity", "solar", "wind",
                                        "area_m2", "occupants", "year_built")]
    return e.groupBy("building_id", "ts_h").agg(*mean_per_energy(energies), *same)


GRAIN_UNITS = {"day": "day", "month": "month", "year": "year"}


def cost_by_period(e: DataFrame, grain: str = "month") -> DataFrame:
    """Cost and consumption per building, energy and period (first day of day, month or year)."""
    if grain not in GRAIN_UNITS:
        raise ValueError(f"grain must be day, month or year, not {grain!r}")
    period = F.col("date") if grain == "day" else F.trunc("date", grain)
    return (e.groupBy(F.lit(grain).alias("grain"), "building_id", "energy",
                      period.alias("period"))
            .agg(total("consumption").alias("consumption"), total("cost", 3).alias("cost")))


def portfolio_kpis(e: DataFrame) -> DataFrame:
    """Per year: consumption and cost per energy, mean per-m2 per type, buildings per rating."""
    y = e.withColumn("year", F.year("date"))
    cons = y.groupBy(F.col("energy").alias("dimension"), "year").agg(total().alias("value"))
    cost = y.groupBy(F.col("energy").alias("dimension"), "year").agg(
        total("cost", 3).alias("value"))
    per_m2 = (non_null(y, "building_type")
              .groupBy(F.col("building_type").alias("dimension"), "year")
              .agg(F.avg("per_m2").alias("value")))
    blds = (y.groupBy(F.coalesce("rating", F.lit("unknown")).alias("dimension"), "year")
            .agg(F.count_distinct("building_id").cast("double").alias("value")))
    parts = [cons.select(F.lit("consumption").alias("kpi"), "*"),
             cost.select(F.lit("cost").alias("kpi"), "*"),
             per_m2.select(F.lit("mean_per_m2").alias("kpi"), "*"),
             blds.select(F.lit("buildings").alias("kpi"), "*")]
    return reduce(DataFrame.unionByName, parts).select("kpi", "dimension", "year", "value")


def intensity_by_rating(e: DataFrame) -> DataFrame:
    stats = (non_null(e, "per_m2").groupBy("rating")
             .agg(F.avg("per_m2").alias("mean_per_m2"),
                  F.stddev_samp("per_m2").alias("std_per_m2"),
                  F.count("*").alias("rows")))
    out = complete_domain(stats, "rating", RATINGS)
    return out.select("rating", "mean_per_m2", "std_per_m2",
                      F.coalesce("rows", F.lit(0)).alias("rows"))


def intensity_ci_by_rating_type(e: DataFrame, z: float = 1.96) -> DataFrame:
    rows = non_null(e, "building_type", "per_m2").filter(F.col("rating").isin(*RATINGS))
    g = (rows.groupBy("rating", "building_type")
         .agg(F.count("*").alias("n"), F.avg("per_m2").alias("mean"),
              F.stddev_samp("per_m2").alias("_sd")))
    hw = F.when(F.col("n") >= 2, F.lit(z) * F.col("_sd") / F.sqrt("n"))
    return g.select("rating", "building_type", "n", "mean", hw.alias("half_width"),
                    (F.col("mean") - hw).alias("low"), (F.col("mean") + hw).alias("high"))
