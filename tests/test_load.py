"""Load curves, closures and typical weeks on hand-made hours."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from gridlens.operators import load
from gridlens.plans import jobs

HOURLY = "building_id string, energy string, unit string, date date, hour int, consumption double"
MONDAY = dt.datetime(2024, 1, 1)


def hours(spark, values, building="B1"):
    """values: consumption by hours since Monday 2024-01-01 00:00."""
    rows = [(building, "gaz", "kWh", (t := MONDAY + dt.timedelta(hours=h)).date(), t.hour, float(v)) for h, v in values.items()]
    return spark.createDataFrame(rows, HOURLY)


def test_closures_run_across_midnight_and_end_at_missing_or_usual_hours(spark):
    values = {h + 168 * week: 100 + (h + week) % 2 for week in range(12) for h in range(60)}
    low = [22, 23, 24, 25, 27, 29, 30]  # in the first week: Monday 22:00 to Tuesday 06:00
    values |= dict.fromkeys(low, 5)
    del values[28], values[26]  # hour 26 and 28 are missing, so 27 stands alone
    got = {r.start_ts: r for r in load.closure_periods(hours(spark, values)).collect()}
    at = lambda h: MONDAY + dt.timedelta(hours=h)
    assert {(s, r.end_ts, r.hours) for s, r in got.items()} == {(at(22), at(25), 4), (at(27), at(27), 1), (at(29), at(30), 2)}
    first = got[at(22)]
    assert first.consumption == 20
    assert first.usual == pytest.approx(sum(np.mean([v for h, v in values.items() if h % 168 == x]) for x in (22, 23, 24, 25)))


def test_every_low_hour_lies_in_one_closure(spark, odd):
    hourly = jobs.clean_readings_hourly(spark, odd)
    low = load.low_hours(hourly)
    periods = load.closure_periods(hourly)
    assert low.count() == sum(r.hours for r in periods.collect()) > 0
    apart = periods.selectExpr("building_id", "energy", "unit", "end_ts + interval 1 hour as start_ts")
    assert apart.join(periods, ["building_id", "energy", "unit", "start_ts"]).count() == 0


def test_gaps_are_filled_from_the_same_weekday_and_hour(spark):
    week = 168
    values = {0: 10, week: 20, 4 * week: 50, 1: 7, 2 + 2 * week: 9, 4 * week + 3: 4}
    curve = load.complete_curve(hours(spark, values)).collect()
    got = {int((r.ts_h - MONDAY).total_seconds() // 3600): r for r in curve}
    assert sorted(got) == list(range(4 * week + 4)) and len(curve) == len(got)
    assert {h: r.consumption for h, r in got.items() if not r.filled} == values
    assert (got[2 * week].consumption, got[3 * week].consumption) == (30, 40)  # on the line from 20 to 50
    assert got[3 * week + 1].consumption == 7 and got[2].consumption == 9  # one side only
    assert got[10].consumption == pytest.approx(np.mean(list(values.values())))  # no hour of this slot at all


def test_curve_keeps_the_hourly_table(spark, odd):
    hourly = jobs.clean_readings_hourly(spark, odd)
    curve = jobs.complete_load_curve(spark, odd)
    keys = ["building_id", "energy", "unit"]
    kept = curve.filter("not filled").selectExpr(*keys, "to_date(ts_h) as date", "hour(ts_h) as hour", "consumption")
    assert kept.exceptAll(hourly).isEmpty() and hourly.exceptAll(kept).isEmpty()
    span = curve.groupBy(*keys).agg({"ts_h": "min", "*": "count"}).count()
    assert span == hourly.select(*keys).distinct().count()
    assert curve.filter("consumption is null").isEmpty()
    assert curve.groupBy(*keys).agg({"*": "count"}).join(
        curve.groupBy(*keys).agg({"ts_h": "max"}).join(curve.groupBy(*keys).agg({"ts_h": "min"}), keys), keys).filter(
        "`count(1)` <> timestampdiff(HOUR, `min(ts_h)`, `max(ts_h)`) + 1").isEmpty()


def lloyd(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(100):
        near = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        moved = np.array([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return ((x[:, None] - centres[None]) ** 2).sum(-1).min(1).sum()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_as_tight_as_the_best_of_many_starts(spark, data_root, folder):
    segments = jobs.load_shape_segments(spark, f"{data_root}/{folder}").collect()
    hourly = jobs.clean_readings_hourly(spark, f"{data_root}/{folder}").filter("energy = 'electricite'")
    profiles = {r.building_id: r.profile for r in load.weekly_profiles(hourly).collect()}
    x = np.array([profiles[r.building_id] for r in segments])
    best = min(lloyd(x, 5, np.random.default_rng(seed)) for seed in range(20))
    assert sum(r.distance ** 2 for r in segments) <= 1.1 * best
    assert {r.segment for r in segments} <= {1, 2, 3, 4, 5}
    inside = defaultdict(list)
    for r, p in zip(segments, x, strict=True):
        inside[r.segment].append((r, p))
    for members in inside.values():
        mean = np.mean([p for _, p in members], axis=0)
        assert all(math.isclose(r.distance, np.linalg.norm(p - mean), abs_tol=1e-9) for r, p in members)


def test_profiles_do_not_depend_on_size(spark):
    values = {h: 3 + h % 24 for h in range(0, 400, 3)}
    small, large = hours(spark, values), hours(spark, {h: 50 * v for h, v in values.items()}, "B2")
    idle = hours(spark, {1: 0, 2: 0}, "B3")
    a, b = (r.profile for r in load.weekly_profiles(small.unionByName(large).unionByName(idle)).collect())
    assert np.allclose(a, b) and len(a) == 168 and a[0] != 1 and a[1] == 1
