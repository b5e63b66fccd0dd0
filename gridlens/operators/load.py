"""Load curves of meters: unbroken curves, runs of suspiciously low hours, lasting
changes of level, and the shapes of typical weeks.

A meter is a building, energy and unit. What is usual for it depends on the weekday and
the hour of day, so its hours fall into 168 slots. A slot holds one hour a week at most,
and all windows here run within a slot or over a few hours of one meter.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_key, weekday
from gridlens.operators.joins import bounded_broadcast, join_aggregate, written

METER = ("building_id", "energy", "unit")
SLOT = (*METER, "weekday", "hour")
SLOTS = 168


def low_hours(hourly: DataFrame, threshold: float = -2.0) -> DataFrame:
    """Hours more than ``-threshold`` sample standard deviations below the mean of their
    slot (``usual``). Slots that never vary have no low hours."""
    slot = Window.partitionBy(*SLOT)
    rows = hourly.withColumn("weekday", weekday("date"))
    rows = rows.select(*METER, hour_key("date", "hour").alias("ts_h"), "consumption",
                       F.avg("consumption").over(slot).alias("usual"), F.stddev_samp("consumption").over(slot).alias("_sd"))
    return rows.filter((F.col("_sd") > 0) & ((F.col("consumption") - F.col("usual")) / F.col("_sd") < threshold)).drop("_sd")


def closure_periods(hourly: DataFrame, threshold: float = -2.0) -> DataFrame:
    """Unbroken runs of low hours per meter: possible closures that nobody declared.

    A missing hour or one that is not low ends a run; midnight does not. Hours of one run
    have the same distance from their place among the meter's low hours.
    """
    low = low_hours(hourly, threshold)
    place = F.row_number().over(Window.partitionBy(*METER).orderBy("ts_h"))
    hour = F.timestamp_diff("HOUR", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("ts_h"))
    return (low.withColumn("_run", hour - place).groupBy(*METER, "_run")
            .agg(F.min("ts_h").alias("start_ts"), F.max("ts_h").alias("end_ts"), F.count(F.lit(1)).alias("hours"),
                 F.sum("consumption").alias("consumption"), F.sum("usual").alias("usual"))
            .drop("_run"))


def complete_curve(hourly: DataFrame) -> DataFrame:
    """Every hour of a meter from its first to its last, with ``filled`` for those it did
    not report.

    A missing hour lies on the straight line in time between the nearest reported hours of
    its slot, before and after; with one side only it takes that one's value, and with none
    the meter's mean. The reported hours and the full grid are put into one shuffle by slot,
    which serves the merge of both and the search for neighbours.
    """
    reported = hourly.select(*METER, hour_key("date", "hour").alias("ts_h"), "consumption")
    grid = reported.groupBy(*METER).agg(F.min("ts_h").alias("_first"), F.max("ts_h").alias("_last"),
                                        F.avg("consumption").alias("_mean"))
    grid = grid.select(*METER, F.explode(F.expr("sequence(_first, _last, interval 1 hour)")).alias("ts_h"), "_mean")
    both = reported.unionByName(grid, allowMissingColumns=True)
    both = both.withColumns({"weekday": weekday("ts_h"), "hour": F.hour("ts_h")}).repartition(*SLOT)
    curve = both.groupBy(*SLOT, "ts_h").agg(F.max("consumption").alias("consumption"), F.max("_mean").alias("_mean"))

    known = F.when(F.col("consumption").isNotNull(), F.struct("ts_h", "consumption"))
    slot = Window.partitionBy(*SLOT).orderBy("ts_h")
    curve = curve.withColumns({
        "_a": F.last(known, ignorenulls=True).over(slot.rowsBetween(Window.unboundedPreceding, 0)),
        "_b": F.first(known, ignorenulls=True).over(slot.rowsBetween(0, Window.unboundedFollowing))})
    a, b = F.col("_a"), F.col("_b")
    share = (F.timestamp_diff("HOUR", a["ts_h"], F.col("ts_h")) / F.timestamp_diff("HOUR", a["ts_h"], b["ts_h"]))
    line = a["consumption"] + (b["consumption"] - a["consumption"]) * share
    return curve.select(*METER, "ts_h", F.coalesce("consumption", line, a["consumption"], b["consumption"], "_mean").alias("consumption"),
                        F.col("consumption").isNull().alias("filled"))


def level_shifts(hourly: DataFrame, buildings: DataFrame, min_days: int = 7) -> DataFrame:
    """The day on which each meter's level changed most for good, as after a leak or a
    renovation.

    A day's level is divided by the mean level of all meters of the same building type on
    that day, which cancels seasons and holidays. The best split leaves the least squared
    deviation from the means of its two sides, of ``min_days`` days at least; that is the
    one whose sides lie furthest apart, so running sums over the meter's days find it.
    """
    types = bounded_broadcast(buildings.select("building_id", "building_type"))
    days = written(hourly.groupBy(*METER, "date").agg(F.avg("consumption").alias("level")).join(types, "building_id"))
    peers = ["building_type", "energy", "unit", "date"]
    means = days.groupBy(*peers).agg(F.avg("level").alias("_peers")).filter("_peers <> 0")
    index = join_aggregate(days, means, peers, "inner").select(*METER, "date", (F.col("level") / F.col("_peers")).alias("index"))

    meter = Window.partitionBy(*METER)
    earlier = meter.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = index.select("*", F.count("index").over(meter).alias("n"), F.avg("index").over(meter).alias("mean"),
                        (F.max("index").over(meter) - F.min("index").over(meter)).alias("_range"))
    # Deviations from the overall mean keep the sums small, and so exact enough to compare.
    off = F.col("index") - F.col("mean")
    rows = rows.select("*", F.count("index").over(earlier).alias("n0"), F.sum(off).over(earlier).alias("_off"),
                       F.sum(off * off).over(meter).alias("_squares"))
    n0, n1 = F.col("n0"), F.col("n") - F.col("n0")
    splits = rows.filter((n0 >= min_days) & (n1 >= min_days) & (F.col("_range") > 1e-12))
    splits = splits.select(*METER, F.col("date").alias("shift_date"), (F.col("mean") + F.col("_off") / n0).alias("before"),
                           (F.col("mean") - F.col("_off") / n1).alias("after"),
                           (F.col("_off") * F.col("_off") * F.col("n") / (n0 * n1) / F.col("_squares")).alias("explained"))
    # Splits that differ by rounding alone are ties, of which the earliest counts.
    rank = F.struct(F.round("explained", 12), -F.unix_date("shift_date"))
    best = F.max_by(F.struct("shift_date", "before", "after", "explained"), rank)
    return splits.groupBy(*METER).agg(best.alias("_best")).select(*METER, "_best.*")


def weekly_profiles(hourly: DataFrame) -> DataFrame:
    """``building_id`` and ``profile``: its mean consumption in each of the 168 slots (Monday
    midnight first) as a share of its mean over all hours, 1 where a slot has no hours.
    Buildings that used nothing are left out."""
    slot = weekday("date") * 24 + F.col("hour")
    slots = hourly.groupBy("building_id", slot.alias("slot")).agg(F.sum("consumption").alias("total"), F.count("consumption").alias("n"))
    mean = F.sum("total") / F.sum("n")
    return (slots.groupBy("building_id")
            .agg(mean.alias("_mean"), F.map_from_entries(F.collect_list(F.struct("slot", F.col("total") / F.col("n")))).alias("_by_slot"))
            .filter("_mean > 0")
            .select("building_id", F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.coalesce(
                F.try_element_at("_by_slot", s) / F.col("_mean"), F.lit(1.0))).alias("profile")))


def shape_segments(profiles: DataFrame, segments: int = 5, starts: int = 8) -> tuple[DataFrame, DataFrame]:
    """Buildings grouped by the shape of their week, and the mean week of each segment.

    k-means depends on where it starts, so the best of several starts is taken. Returns
    (``building_id``, ``segment`` from 1, ``distance`` to the segment's mean week) and
    (``segment``, ``weekday``, ``hour``, ``level``, ``buildings``).
    """
    rows = written(profiles.withColumn("features", array_to_vector("profile")))
    if rows.isEmpty():
        none = rows.select("building_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
        return none, none.selectExpr("segment", "0 as weekday", "0 as hour", "distance as level", "0L as buildings")
    rows.persist()
    models = [KMeans(k=segments, seed=seed, maxIter=50, tol=1e-6).fit(rows) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    placed = written(best.transform(rows).select("building_id", (F.col("prediction") + 1).alias("segment"), "profile"))
    rows.unpersist()
    week = (placed.select("segment", F.posexplode("profile").alias("slot", "value")).groupBy("segment", "slot")
            .agg(F.avg("value").alias("level"), F.count(F.lit(1)).alias("buildings")))
    week = written(week)
    means = week.groupBy("segment").agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "level"))), lambda x: x["level"]).alias("mean"))
    squares = F.zip_with("profile", "mean", lambda x, m: (x - m) * (x - m))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return (join_aggregate(placed, means, "segment").select("building_id", "segment", distance.alias("distance")),
            week.select("segment", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"),
                        "level", "buildings"))
