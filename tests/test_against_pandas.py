"""Gap filling and correlation agree with pandas on generated series."""

import datetime as dt
import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.operators import stats, weather

values = st.lists(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 1))),
                  min_size=1, max_size=30)


def _frame(spark, vals, col):
    rows = [("M", dt.datetime(2023, 1, 1) + dt.timedelta(hours=3 * i), v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"municipality string, ts_h timestamp_ntz, {col} double")


def _same(a, b):
    return all((x is None and (y is None or math.isnan(y))) or
               (x is not None and y is not None and not math.isnan(y) and math.isclose(x, y, abs_tol=1e-9))
               for x, y in zip(a, b)) and len(a) == len(b)


@settings(max_examples=20, deadline=None)
@given(values)
def test_interpolation_matches_pandas(spark, vals):
    got = [r.temperature for r in
           weather.interpolate(_frame(spark, vals, "temperature"), ["temperature"]).orderBy("ts_h").collect()]
    want = pd.Series(vals, dtype="float64").interpolate(limit_direction="both").tolist()
    assert _same(got, want)


@settings(max_examples=20, deadline=None)
@given(values)
def test_fill_matches_pandas(spark, vals):
    got = [r.rain for r in weather.fill_forward(_frame(spark, vals, "rain"), ["rain"]).orderBy("ts_h").collect()]
    want = pd.Series(vals, dtype="float64").ffill().bfill().tolist()
    assert _same(got, want)


pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(-20, 20).map(float)),
                           st.one_of(st.none(), st.integers(-20, 20).map(float))),
                 min_size=0, max_size=25)


@settings(max_examples=20, deadline=None)
@given(pairs)
def test_pairwise_pearson_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    got = df.agg(stats.pearson("x", "y")).collect()[0][0]
    p = pd.DataFrame(rows, columns=["x", "y"], dtype="float64")
    want = p["x"].corr(p["y"]) if len(p) else float("nan")
    if want is None or math.isnan(want):
        assert got is None
    else:
        assert got is not None and math.isclose(got, want, abs_tol=1e-9)
