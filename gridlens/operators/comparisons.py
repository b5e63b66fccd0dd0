"""Fair comparisons of buildings and years: against the weather, against peers of the
same type and size, against closed hours and against last year's bill.

A meter is a building, energy and unit. Hourly rows are summed per meter (and day or
month) first; attributes, prices and weather join these sums wherever the result allows,
so that what is shuffled grows with meters and not with readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import weekday
from gridlens.operators.joins import bounded_broadcast, join_aggregate, written

METER = ("building_id", "energy", "unit")
#: Building types that are closed at weekends.
WEEKEND_CLOSED = ("ecole", "mairie")


def daily_prices(tariffs: DataFrame) -> DataFrame:
    """``unit_price`` per energy and date: of several valid tariffs the one that began last,
    so that no hour is paid twice."""
    days = (tariffs.filter("valid_from <= valid_to")
            .select("energy", "valid_from", "unit_price", F.explode(F.sequence("valid_from", "valid_to")).alias("date")))
    latest = F.max(F.struct("valid_from", "unit_price"))["unit_price"]
    return days.groupBy("energy", "date").agg(latest.alias("unit_price"))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def weather_adjusted(hourly: DataFrame, buildings: DataFrame, weather: DataFrame, base_year: int = 2023,
                     year: int = 2024, heated_below: float = 18.0) -> DataFrame:
    """Use per building in ``year`` beside what its behaviour in ``base_year`` predicts for the
    weather of ``year``.

    A day's use is its mean hour times 24, so missing hours do not lower it. Per building,
    use follows the degrees below ``heated_below`` on a straight line fitted to the base
    year. The sum of a line's values needs only the number of days and the sum of degrees,
    so one aggregation gives both the fit and the expectation.
    """
    days = (hourly.filter(F.col("date").between(f"{min(base_year, year)}-01-01", f"{max(base_year, year)}-12-31"))
            .groupBy("building_id", "date").agg((F.avg("consumption") * 24).alias("use")))
    sites = bounded_broadcast(buildings.select("building_id", "municipality"))
    cold = (weather.groupBy("municipality", F.to_date("ts_h").alias("date")).agg(F.avg("temperature").alias("_t"))
            .filter("_t is not null")
            .select("municipality", "date", F.greatest(F.lit(0.0), heated_below - F.col("_t")).alias("cold")))
    days = join_aggregate(days.join(sites, "building_id"), cold, ["municipality", "date"], "inner")
    before, now = F.year("date") == base_year, F.year("date") == year
    x, y = F.when(before, F.col("cold")), F.when(before, F.col("use"))
    fits = (days.groupBy("building_id")
            .agg(F.count_if(before).alias(f"days_{base_year}"), F.count_if(now).alias(f"days_{year}"),
                 F.sum(F.when(now, F.col("use"))).alias("actual"), F.sum(F.when(now, F.col("cold"))).alias("_cold"),
                 F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_start"),
                 (F.min(x) < F.max(x)).alias("_varies"))
            .filter(F.col(f"days_{year}") > 0))
    expected = F.when(F.col("_varies"), F.col("_start") * F.col(f"days_{year}") + F.col("_slope") * F.col("_cold"))
    fits = fits.withColumn("expected", expected)
    return fits.select("building_id", f"days_{base_year}", f"days_{year}", "actual", "expected",
                       F.when(F.col("expected") > 0, F.col("actual") / F.col("expected")).alias("ratio"))


def municipal_benchmark(hourly: DataFrame, buildings: DataFrame) -> DataFrame:
    """Consumption per municipality beside what the same floor area of each building type
    uses across the portfolio; a ratio above 1 means more than types and areas explain."""
    sites = buildings.filter("area_m2 > 0").select("building_id", "municipality", "building_type", "area_m2")
    levels = written(hourly.groupBy(*METER).agg(F.avg("consumption").alias("level"))
                     .join(bounded_broadcast(sites), "building_id"))
    kind = ["building_type", "energy", "unit"]
    rates = levels.groupBy(*kind).agg((F.sum("level") / F.sum("area_m2")).alias("rate"))
    actual, expected = F.sum("level"), F.sum(F.col("rate") * F.col("area_m2"))
    return (join_aggregate(levels, rates, kind, "inner").groupBy("municipality", "energy", "unit")
            .agg(F.count(F.lit(1)).alias("buildings"), actual.alias("actual"), expected.alias("expected"),
                 _ratio(actual, expected).alias("ratio")))


def closed_hours_use(hourly: DataFrame, buildings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each meter uses and costs while its building is closed: at night (23:00 to 06:00)
    and, for schools and town halls, at weekends."""
    types = bounded_broadcast(buildings.select("building_id", "building_type"))
    prices = tariffs.transform(daily_prices)
    rows = join_aggregate(hourly.join(types, "building_id"), prices, ["energy", "date"])
    closed = ((F.col("hour") == 23) | (F.col("hour") <= 5)
              | (F.col("building_type").isin(*WEEKEND_CLOSED) & (weekday("date") >= 5)))
    use, shut = F.col("consumption"), F.col("closed")
    sums = rows.withColumn("closed", closed).groupBy(*METER).agg(
        F.coalesce(F.sum(F.when(shut, use)), F.lit(0.0)).alias("closed_consumption"), F.sum(use).alias("_all"),
        F.avg(F.when(shut, use)).alias("_closed_level"), F.avg(F.when(~shut, use)).alias("_open_level"),
        F.coalesce(F.sum(F.when(shut, use * F.col("unit_price"))), F.lit(0.0)).alias("closed_cost"))
    return sums.select(*METER, "closed_consumption", _ratio(F.col("closed_consumption"), F.col("_all")).alias("share"),
                       _ratio(F.col("_closed_level"), F.col("_open_level")).alias("level_ratio"), "closed_cost")


def cost_change_drivers(hourly: DataFrame, tariffs: DataFrame, base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Why the bill of each meter and month changed between two years.

    The hours effect is what the change in metered hours alone would have cost at the base
    year's cost per hour, the use effect what the change in use per hour adds at the base
    year's mean price, and the price effect is the rest. The three add up to the change.
    """
    year_of = F.year("date")
    priced = join_aggregate(hourly.filter(year_of.isin(base_year, year)), daily_prices(tariffs), ["energy", "date"], "inner")
    sums = []
    for name, y in (("0", base_year), ("1", year)):
        use = F.when(year_of == y, F.col("consumption"))
        sums += [F.count(use).alias(f"h{name}"), F.coalesce(F.sum(use), F.lit(0.0)).alias(f"q{name}"),
                 F.coalesce(F.sum(use * F.col("unit_price")), F.lit(0.0)).alias(f"c{name}")]
    months = priced.groupBy(*METER, F.month("date").alias("month")).agg(*sums)
    h0, q0, c0, h1, q1, c1 = (F.col(n) for n in ("h0", "q0", "c0", "h1", "q1", "c1"))
    both = (h0 > 0) & (h1 > 0)
    months = months.withColumn("hours_effect", F.when(both, (h1 - h0) * c0 / h0).otherwise(c1 - c0))
    left = c1 - c0 - F.col("hours_effect")
    months = months.withColumn("use_effect", F.when(~both, 0.0).when((q0 == 0) | (q1 == 0), left)
                               .otherwise((q1 - h1 * q0 / h0) * c0 / q0))
    price = F.when(~both | (q0 == 0) | (q1 == 0), 0.0).otherwise(left - F.col("use_effect"))
    return months.select(*METER, "month", c0.alias(f"cost_{base_year}"), c1.alias(f"cost_{year}"),
                         "hours_effect", "use_effect", price.alias("price_effect"))
