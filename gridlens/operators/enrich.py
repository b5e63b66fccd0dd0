"""The enriched fact table: hourly consumption with buildings, weather, tariff,
costs, ratios, deviation from the building-type mean and calendar columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_key, season, weekday
from gridlens.functions.rounding import cents, round_offset_from_mean, round_ratio, to_scaled
from gridlens.operators.joins import join_aggregate, with_buildings, with_surroundings, with_tariffs

ENRICHED_COLUMNS = (
    "building_id", "energy", "unit", "date", "hour", "ts_h", "consumption",
    "name", "building_type", "municipality", "area_m2", "year_built", "rating", "occupants",
    "temperature", "humidity", "solar", "wind", "rain",
    "valid_from", "unit_price", "cost", "per_occupant", "per_m2", "ipe", "type_deviation",
    "season", "month", "year", "weekday",
)
ENRICHED_KEY = ("building_id", "energy", "date", "hour", "valid_from")


def ratio_3(num_cents, den) -> "F.Column":
    """(value in cents) / den rounded half up to 3 decimals; NULL for a NULL or 0 divisor."""
    return to_scaled(round_ratio(num_cents * F.lit(10), den.cast("long")), 3)


# Unit prices are carried as whole units of 1e-8 (exact for prices with up to
# eight decimals), so consumption in cents times price fits in a long.
PRICE_SCALE = 8


def cost(consumption: str = "consumption", price: str = "unit_price"):
    """consumption * unit_price, exact product rounded half up to 3 decimals."""
    product = cents(consumption) * cents(price, PRICE_SCALE)
    return to_scaled(round_ratio(product, F.lit(10 ** (2 + PRICE_SCALE - 3))), 3)


def add_type_deviation(df: DataFrame, by: str = "building_type",
                       means_from: DataFrame | None = None) -> DataFrame:
    """consumption minus the mean consumption of all rows of its group (half up, 3 decimals).

    The group means are one row per group, computed with partial aggregation and
    joined back, so a large group never lands in one task (a window over five
    building types would). ``means_from`` may give a narrower table with the
    same rows per group (e.g. before a left join that adds columns only).
    """
    c = cents("consumption")
    src = df if means_from is None else means_from
    means = (src.filter(F.col(by).isNotNull()).groupBy(by)
             .agg(F.sum(c).alias("_s"), F.count("consumption").alias("_n")))
    out = join_aggregate(df, means, by)
    # In thousandths: 10*c - 10*s/n, rounded half away from zero.
    dev = to_scaled(round_offset_from_mean(c * F.lit(10), F.col("_s") * F.lit(10), F.col("_n")), 3)
    return out.select("*", dev.alias("type_deviation")).drop("_s", "_n")


def enrich(hourly: DataFrame, buildings: DataFrame, weather: DataFrame,
           tariffs: DataFrame, tariff_join: str = "inner", columns=ENRICHED_COLUMNS,
           deal_out: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Join hourly rows to buildings (left), weather by municipality and hour (left)
    and every tariff valid on the date (inner by default), then derive cost,
    per-occupant and per-m2 ratios, type deviation and calendar columns taken
    from the reading's own hour. ``columns`` may add ``has_weather``. ``deal_out`` may
    distribute the rows for a writer, while they are still narrow."""
    ts_h = hour_key("date", "hour")
    base = hourly.select("*", ts_h.alias("ts_h"), F.month(ts_h).alias("month"), F.year(ts_h).alias("year"))
    joined = with_tariffs(with_surroundings(base, buildings, weather, deal_out), tariffs, how=tariff_join)
    # The weather join is a left join on a unique key, so it changes no row
    # count: type means are taken before it, from a narrower plan.
    typed = with_buildings(hourly.select("building_id", "consumption", "energy", "date"), buildings, ["building_type"])
    priced = with_tariffs(typed, tariffs, how=tariff_join)
    c = cents("consumption")
    derived = joined.select(
        "*",
        cost().alias("cost"),
        ratio_3(c, F.col("occupants")).alias("per_occupant"),
        ratio_3(c, F.col("area_m2")).alias("per_m2"),
        season("ts_h").alias("season"), weekday("ts_h").alias("weekday"))
    derived = derived.withColumn("ipe", F.col("per_m2"))
    return add_type_deviation(derived, means_from=priced).select(*columns)
