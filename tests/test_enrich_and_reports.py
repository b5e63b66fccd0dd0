"""Enrichment joins and derived columns, and report boundary cases."""

import datetime as dt


from gridlens.operators import  stats
from gridlens.operators.enrich import ENRICHED_COLUMNS, enrich
from tests.builders import buildings, tariffs

HOURLY = "building_id string, energy string, unit string, date date, hour int, consumption double"
WEATHER = ("municipality string, ts_h timestamp_ntz, temperature double, humidity double, "
           "solar double, wind double, rain double, day date, month int, season string, weekday int")


def _enrich(spark, hourly_rows, weather_rows=()):
    h = spark.createDataFrame(hourly_rows, HOURLY)
    b = buildings(spark, [("B1", "Ecole", "ecole", "Ville", 200, 1990, "C", 8),
                          ("B2", "Mairie", "mairie", "Ville", 0, 1990, None, None)])
    w = spark.createDataFrame(list(weather_rows), WEATHER)
    return enrich(h, b, w, tariffs(spark))


def test_tariff_boundaries_and_overlap(spark):
    rows = [("B1", "electricite", "kWh", dt.date(2023, 6, 30), 1, 10.0),
            ("B1", "electricite", "kWh", dt.date(2023, 7, 1), 1, 10.0),
            ("B1", "electricite", "kWh", dt.date(2025, 1, 1), 1, 10.0),
            ("B1", "gaz", "kWh", dt.date(2024, 12, 20), 1, 10.0)]
    e = _enrich(spark, rows)
    got = sorted((r.date, r.energy, r.unit_price, r.cost) for r in e.collect())
    assert got == [(dt.date(2023, 6, 30), "electricite", 0.18, 1.8),
                   (dt.date(2023, 7, 1), "electricite", 0.2, 2.0),
                   (dt.date(2024, 12, 20), "gaz", 0.1, 1.0),
                   (dt.date(2024, 12, 20), "gaz", 0.12, 1.2)]
    assert e.columns == list(ENRICHED_COLUMNS)


def test_reading_without_weather_keeps_calendar(spark):
    e = _enrich(spark, [("B1", "gaz", "kWh", dt.date(2023, 1, 15), 3, 5.0)]).collect()[0]
    assert (e.temperature, e.season, e.month, e.year, e.weekday) == (None, "Hiver", 1, 2023, 6)
    assert e.ts_h == dt.datetime(2023, 1, 15, 3)


def test_weather_attaches_by_municipality_and_hour(spark):
    w = [("Ville", dt.datetime(2023, 1, 15, 3), 4.5, 80.0, 0.0, 3.0, 0.2,
          dt.date(2023, 1, 15), 1, "Hiver", 6)]
    e = _enrich(spark, [("B1", "gaz", "kWh", dt.date(2023, 1, 15), 3, 5.0),
                        ("B1", "gaz", "kWh", dt.date(2023, 1, 15), 4, 5.0)], w).orderBy("hour").collect()
    assert [r.temperature for r in e] == [4.5, None]


def test_ratios_round_half_up_and_null_divisors(spark):
    rows = [("B1", "gaz", "kWh", dt.date(2023, 1, 15), 3, 0.01),
            ("B2", "gaz", "kWh", dt.date(2023, 1, 15), 3, 5.0)]
    e = {r.building_id: r for r in _enrich(spark, rows).collect()}
    # 0.01 / 8 = 0.00125 -> 0.001; 0.01 / 200 = 0.00005 -> 0.0
    assert (e["B1"].per_occupant, e["B1"].per_m2, e["B1"].ipe) == (0.001, 0.0, 0.0)
    assert (e["B2"].per_occupant, e["B2"].per_m2) == (None, None)


def test_type_deviation(spark):
    rows = [("B1", "gaz", "kWh", dt.date(2023, 1, 15), h, v) for h, v in ((1, 1.0), (2, 2.0), (3, 4.0))]
    e = sorted(r.type_deviation for r in _enrich(spark, rows).collect())
    # mean 7/3: deviations -1.333..., -0.333..., 1.666...
    assert e == [-1.333, -0.333, 1.667]


def test_zscore_constant_and_single_row_groups(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("B", 3.0), ("C", 1.0), ("C", 3.0)],
                               "building_id string, consumption double")
    got = {(r.building_id, r.consumption): r.zscore for r in stats.add_zscore(df).collect()}
    assert got[("A", 1.0)] is None and got[("B", 3.0)] is None
    assert abs(got[("C", 3.0)] - 0.7071067811865475) < 1e-12


def test_pearson_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (None, 9.0), (4.0, 7.0)],
                               "x double, y double")
    r = df.agg(stats.pearson("x", "y")).collect()[0][0]
    assert abs(r - 0.848555) < 1e-6
    c = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert c.agg(stats.pearson("x", "y")).collect()[0][0] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4, 10)], "v double")
    h = {r.bin: r.rows for r in stats.histogram(df, "v", bins=5).collect()}
    assert h == {1: 2, 2: 2, 3: 1, 4: 0, 5: 1}
