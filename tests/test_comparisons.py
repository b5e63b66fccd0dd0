"""Comparisons with weather, peers, closed hours and last year, on hand-made hours."""

import datetime as dt

import numpy as np
import pytest

from gridlens.operators import cleaning, comparisons, load
from tests.builders import buildings, readings, tariffs

HOURLY = "building_id string, energy string, unit string, date date, hour int, consumption double"
D = dt.date


def site(name, kind="ecole", town="Lyon", area=100):
    return (name, name, kind, town, area, 2000, "C", 10)


def hourly(spark, rows, energy="gaz"):
    """rows: (building, date, hour, consumption)."""
    return spark.createDataFrame([(b, energy, "kWh", d, h, float(v)) for b, d, h, v in rows], HOURLY)


def weather_days(spark, temperatures, town="Lyon"):
    rows = [(town, dt.datetime.combine(d, dt.time(12)), t) for d, t in temperatures.items()]
    return spark.createDataFrame(rows, "municipality string, ts_h timestamp_ntz, temperature double")


def test_gas_is_expected_from_last_years_line_and_this_years_cold(spark):
    days = {D(2023, 1, 1): 8.0, D(2023, 1, 2): 18.0, D(2023, 7, 1): 25.0, D(2024, 1, 1): 13.0, D(2024, 1, 2): None}
    use = {D(2023, 1, 1): 5, D(2023, 1, 2): 1, D(2023, 7, 1): 1, D(2024, 1, 1): 2, D(2024, 1, 2): 50}
    rows = [("A", d, h, v) for d, v in use.items() for h in (3, 4)]
    rows += [("new", D(2024, 1, 1), 0, 7), ("unknown", D(2024, 1, 1), 0, 7), ("gone", D(2023, 1, 1), 0, 7)]
    got = comparisons.weather_adjusted(hourly(spark, rows), buildings(spark, [site("A"), site("new"), site("gone")]),
                                       weather_days(spark, days))
    got = {r.building_id: r for r in got.collect()}
    assert set(got) == {"A", "new"}
    a = got["A"]  # 24 a day without cold, 9.6 more for each degree below 18
    assert (a.days_2023, a.days_2024, a.actual) == (3, 1, 48)
    assert (a.expected, a.ratio) == (pytest.approx(72), pytest.approx(2 / 3))
    assert (got["new"].days_2023, got["new"].expected, got["new"].ratio) == (0, None, None)


def test_municipalities_are_compared_for_equal_types_and_areas(spark):
    sites = [site("A", area=100), site("B", town="Nice", area=300), site("C", "piscine", "Nice", 50), site("none", area=None)]
    rows = [("A", D(2024, 1, 1), 0, 10), ("A", D(2024, 1, 1), 1, 30), ("B", D(2024, 1, 1), 0, 20), ("C", D(2024, 1, 1), 0, 9),
            ("none", D(2024, 1, 1), 0, 99), ("unknown", D(2024, 1, 1), 0, 99)]
    got = {r.municipality: r for r in comparisons.municipal_benchmark(hourly(spark, rows), buildings(spark, sites)).collect()}
    assert (got["Lyon"].buildings, got["Lyon"].actual, got["Lyon"].expected, got["Lyon"].ratio) == (1, 20, 10, 2)
    assert (got["Nice"].buildings, got["Nice"].actual, got["Nice"].expected) == (2, 29, 39)


def test_closed_hours_are_nights_and_weekends_of_schools(spark):
    saturday, friday = D(2023, 1, 7), D(2023, 1, 6)
    rows = [(b, d, h, 1 + h) for b in ("school", "pool") for d in (friday, saturday) for h in (5, 6, 23)]
    sites = buildings(spark, [site("school"), site("pool", "piscine")])
    got = {r.building_id: r for r in comparisons.closed_hours_use(hourly(spark, rows), sites, tariffs(spark)).collect()}
    assert (got["pool"].closed_consumption, got["school"].closed_consumption) == (60, 67)
    assert got["school"].share == pytest.approx(67 / 74)
    assert got["school"].level_ratio == pytest.approx(67 / 5 / 7)
    assert got["pool"].closed_cost == pytest.approx(60 * 0.09)


def test_an_hour_is_paid_once_at_the_latest_tariff(spark):
    prices = comparisons.daily_prices(tariffs(spark)).filter("energy = 'gaz' and date >= '2024-12-15'")
    got = {r.date: r.unit_price for r in prices.collect()}
    assert (len(got), got[D(2024, 12, 15)], got[D(2024, 12, 16)], got[D(2024, 12, 31)]) == (17, 0.12, 0.10, 0.10)


def test_effects_add_up_to_the_change_of_the_bill(spark):
    rows = [("A", D(2023, 3, 1), 0, 10), ("A", D(2023, 3, 1), 1, 10), ("A", D(2024, 3, 1), 0, 30),
            ("new", D(2024, 3, 1), 0, 10), ("idle", D(2023, 3, 1), 0, 0), ("idle", D(2024, 3, 1), 0, 10)]
    got = {r.building_id: r for r in comparisons.cost_change_drivers(hourly(spark, rows), tariffs(spark)).collect()}
    effects = {b: (r.hours_effect, r.use_effect, r.price_effect) for b, r in got.items()}
    assert effects["A"] == pytest.approx((-0.9, 1.8, 0.9))  # half the hours, three times the use, 0.12 for 0.09
    assert effects["new"] == pytest.approx((1.2, 0, 0)) and effects["idle"] == pytest.approx((0, 1.2, 0))
    for b, r in got.items():
        assert sum(effects[b]) == pytest.approx(r.cost_2024 - r.cost_2023)


def test_a_level_shift_is_found_behind_the_season(spark):
    start, season = D(2024, 1, 1), [10 + 5 * np.sin(i / 9) for i in range(60)]
    rows = [(b, start + dt.timedelta(days=i), 8, s * (2 if b == "leak" and i >= 41 else 1))
            for i, s in enumerate(season) for b in ("leak", *"ABCD")]
    rows += [("brief", start + dt.timedelta(days=i), 8, i) for i in range(13)]
    sites = buildings(spark, [site(b) for b in ("leak", *"ABCD")] + [site("brief", "piscine")])
    got = {r.building_id: r for r in load.level_shifts(hourly(spark, rows), sites).collect()}
    assert set(got) == {"leak", *"ABCD"}
    leak = got["leak"]
    assert leak.shift_date == start + dt.timedelta(days=41) and leak.explained == pytest.approx(1)
    assert (leak.before, leak.after) == (pytest.approx(1), pytest.approx(2 / 1.2))


def test_arrival_decides_between_day_first_and_month_first(spark):
    at = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    cases = [("03/04/2024 10:00", at(2024, 4, 3, 12), (2024, 4, 3)), ("03/04/2024 10:00", at(2024, 3, 5), (2024, 3, 4)),
             ("03/04/2024 10:00", at(2024, 1, 1), (2024, 3, 4)), ("13/04/2024 10:00", at(2024, 1, 1), (2024, 4, 13)),
             ("2024-04-03 10:00:00", at(2024, 1, 1), (2024, 4, 3)), ("04/04/2024 10:00", at(2025, 1, 1), (2024, 4, 4))]
    raw = readings(spark, [(str(i), text, "gaz", "1", "kWh", arrival) for i, (text, arrival, _) in enumerate(cases)])
    got = {r.building_id: r.ts for r in cleaning.redate_readings(raw).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [dt.datetime(*day, 10) for _, _, day in cases]
