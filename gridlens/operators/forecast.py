"""Daily consumption forecast per building and energy.

The model is fitted with grouped aggregations, so it trains in one distributed
pass however many buildings there are:

    forecast = weekday_mean(b, e, weekday) + a(b, e) + s(b, e) * temperature

``weekday_mean`` is the mean daily total of that building, energy and weekday
before the cut-off; ``a`` and ``s`` are the least-squares line of the residual
on the day's mean outdoor temperature in the building's municipality. A day
without a temperature uses the municipality's mean for that calendar month;
without either, the weekday mean alone. Forecasts are floored at 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.joins import join_aggregate, with_buildings
from gridlens.operators.summaries import total

KEY = ("building_id", "energy")


def daily_actuals(hourly: DataFrame) -> DataFrame:
    """Daily total per building, energy and date."""
    return hourly.groupBy("building_id", "energy", "date").agg(total().alias("actual"))


def _with_temperature(days: DataFrame, weather: DataFrame, buildings: DataFrame) -> DataFrame:
    day = weather.groupBy("municipality", F.to_date("ts_h").alias("date")).agg(
        F.avg("temperature").alias("_t"))
    month = weather.groupBy("municipality", F.month("ts_h").alias("_m")).agg(
        F.avg("temperature").alias("_tm"))
    sites = buildings.select("building_id", "municipality").distinct()
    out = (with_buildings(days, sites).join(day, ["municipality", "date"], "left")
           .withColumn("_m", F.month("date")))
    out = join_aggregate(out, month, ["municipality", "_m"])
    return out.withColumn("temperature", F.coalesce("_t", "_tm")).drop("_t", "_tm", "_m")


def baseline(actuals: DataFrame, cutoff: dt.date) -> DataFrame:
    """Mean daily actual per building, energy and weekday before the cut-off."""
    train = actuals.filter(F.col("date") < F.lit(cutoff))
    return (train.groupBy(*KEY, F.weekday("date").alias("weekday"))
            .agg(F.avg("actual").alias("weekday_mean")))


def forecast_daily(hourly: DataFrame, buildings: DataFrame, weather: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Forecast for every building, energy and date in [cutoff, end] that has an actual."""
    actuals = daily_actuals(hourly)
    days = _with_temperature(actuals, weather, buildings).withColumn("weekday", F.weekday("date"))
    base = baseline(actuals, cutoff)
    train = (days.filter(F.col("date") < F.lit(cutoff)).join(base, [*KEY, "weekday"])
             .withColumn("_r", F.col("actual") - F.col("weekday_mean")))
    fit = train.groupBy(*KEY).agg(F.regr_slope("_r", "temperature").alias("_s"),
                                  F.regr_intercept("_r", "temperature").alias("_a"))
    target = days.filter(F.col("date").between(F.lit(cutoff), F.lit(end)))
    scored = target.join(base, [*KEY, "weekday"], "left").join(fit, list(KEY), "left")
    adjust = F.coalesce(F.col("_a") + F.col("_s") * F.col("temperature"), F.lit(0.0))
    value = F.coalesce(F.col("weekday_mean"), F.lit(0.0)) + F.when(
        F.col("weekday_mean").isNotNull(), adjust).otherwise(F.lit(0.0))
    return scored.dropna(subset=list(KEY)).select(*KEY, "date", F.greatest(value, F.lit(0.0)).alias("forecast"))


def forecast_error(hourly: DataFrame, forecast: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Mean absolute error of the forecast and of the weekday-mean baseline on the same rows."""
    actuals = daily_actuals(hourly)
    base = baseline(actuals, cutoff)
    rows = (forecast.join(actuals, [*KEY, "date"])
            .withColumn("weekday", F.weekday("date"))
            .join(base, [*KEY, "weekday"], "left"))
    return rows.agg(F.count("*").alias("rows"),
                    F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
                    F.avg(F.abs(F.coalesce("weekday_mean", F.lit(0.0)) - F.col("actual")))
                    .alias("baseline_mae"))
