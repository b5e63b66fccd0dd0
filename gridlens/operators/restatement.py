"""What was known when: figures as published at a past date beside those of today.

Readings are sent again with corrected values, and some arrive weeks late. Of several
rows for one reading time the one received last counts (the smallest value among rows
received together), so every past state follows from the times of arrival alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import cents, round_ratio, to_scaled
from gridlens.operators.cleaning import CLUSTER_KEYS, VALUE_SCALE, exact_mean

HOUR = ("building_id", "energy", "unit", "date", "hour")


def _received(parsed: DataFrame) -> DataFrame:
    """Valid readings with ``date`` and ``hour``, clustered by hour."""
    valid = parsed.filter(F.col("ts").isNotNull() & F.col("value").between(0, 10000))
    return (valid.select("building_id", "energy", "unit", "ts", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"),
                         "received_at", "value").repartition(*CLUSTER_KEYS))


def _last(condition: Column | None = None) -> Column:
    """The value received last; the smallest one of those received together."""
    row = F.struct("received_at", (-F.col("value")).alias("_v"))
    return -F.max(row if condition is None else F.when(condition, row))["_v"]


def monthly_restatement(parsed: DataFrame, close_day: int = 6) -> DataFrame:
    """Consumption per meter and month as known when the month's books closed and now.

    Books close at 00:00 UTC on ``close_day`` of the next month. Both states come from one
    pass: a reading time keeps its last value and its last value received in time.
    """
    closed = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_day - 1).cast("timestamp")
    values = (_received(parsed).groupBy(*HOUR, "ts")
              .agg(_last().alias("now"), _last(F.col("received_at") < closed).alias("at_close")))
    hours = values.groupBy(*HOUR).agg(exact_mean("now").alias("now"), exact_mean("at_close").alias("at_close"))
    now, at_close = F.sum(cents("now")), F.sum(cents("at_close"))
    return (hours.groupBy("building_id", "energy", "unit", F.trunc("date", "month").alias("month"))
            .agg(to_scaled(at_close, 2).alias("consumption_at_close"), to_scaled(now, 2).alias("consumption_now"),
                 to_scaled(now - at_close, 2).alias("change"), F.count("at_close").alias("hours_at_close"),
                 F.count("now").alias("hours_now")))


def value_history(parsed: DataFrame) -> DataFrame:
    """Every consumption that an hour has had, with the dates from which (``known_from``)
    and up to which (``known_to``, exclusive; null while it holds) it was known.

    A reading time changes the sum of its hour by the step from its former value, so the
    hour's mean at any date is a running sum of steps over a running number of readings.
    """
    day = F.to_date("received_at").alias("known_from")
    at = Window.partitionBy(*HOUR, "ts").orderBy("known_from")
    of_hour = Window.partitionBy(*HOUR).orderBy("known_from")
    states = _received(parsed).groupBy(*HOUR, "ts", day).agg(cents(_last(), VALUE_SCALE).alias("_units"))
    before = F.lag("_units").over(at)
    steps = states.select(*HOUR, "known_from", (F.col("_units") - F.coalesce(before, F.lit(0))).alias("_step"),
                          before.isNull().cast("long").alias("_new"))
    days = steps.groupBy(*HOUR, "known_from").agg(F.sum("_step").alias("_step"), F.sum("_new").alias("_new"))
    total, n = F.sum("_step").over(of_hour), F.sum("_new").over(of_hour)
    days = days.withColumns({"_total": total, "_n": n})
    values = days.select(*HOUR, "known_from", to_scaled(
        round_ratio(F.col("_total"), F.col("_n") * 10 ** (VALUE_SCALE - 2)), 2).alias("consumption"))
    changed = values.withColumn("_was", F.lag("consumption").over(of_hour)).filter("_was is null or _was <> consumption")
    return changed.select(*HOUR, "known_from", F.lead("known_from").over(of_hour).alias("known_to"), "consumption")
