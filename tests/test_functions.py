"""Column functions: time and number parsing, exact rounding, calendar, ratings."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.functions import (MONTH_FIRST_LAYOUTS, parse_number, parse_timestamp,
                                round_ratio, season, weekday)


def _one(spark, expr, rows, schema="s string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_timestamp_layouts(spark):
    texts = ["2023-03-25 05:00:00", "25/03/2023 05:00", "03/25/2023 05:00:00",
             "2023-03-25T05:00:00", " 2023-1-2 3:04:05\t", "03/25/2023 05:00"]
    got = _one(spark, parse_timestamp("s"), [(t,) for t in texts])
    assert got == [dt.datetime(2023, 3, 25, 5), dt.datetime(2023, 3, 25, 5),
                   dt.datetime(2023, 3, 25, 5), dt.datetime(2023, 3, 25, 5),
                   dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 3, 25, 5)]


def test_ambiguous_slash_date_is_day_first_by_default(spark):
    got = _one(spark, parse_timestamp("s"), [("03/04/2023 05:00:00",)])
    assert got == [dt.datetime(2023, 4, 3, 5)]
    got = _one(spark, parse_timestamp("s", MONTH_FIRST_LAYOUTS), [("03/04/2023 05:00:00",)])
    assert got == [dt.datetime(2023, 3, 4, 5)]


def test_bad_times_are_null(spark):
    bad = ["31/02/2023 00:00", "2023-01-01", "", "hier 14h", "12023-01-01 00:00:00",
           "2023-01-01 24:00:00", "2023-01-01 00:00:60", "2023-01-01 00:00:00\n", None]
    assert _one(spark, parse_timestamp("s"), [(t,) for t in bad]) == [None] * len(bad)


def test_time_text_is_matched_once_for_all_layouts(spark):
    plan = spark.createDataFrame([("25/03/2023 05:00",)], "s string").select(parse_timestamp("s").alias("t"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_no_time_zone_shift(spark):
    # 02:00 on this day does not exist in Paris; a wall-clock reading keeps it.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = _one(spark, parse_timestamp("s"), [("2023-03-26 02:00:00",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 3, 26, 2)]


def test_numbers(spark):
    texts = ["8,02", "1e3", "---", "1,234.5", "NaN", " 12.5 ", "Infinity", "1d", "", None, "-0.01"]
    got = _one(spark, parse_number("s"), [(t,) for t in texts])
    assert got == [8.02, 1000.0, None, None, None, 12.5, None, None, None, None, -0.01]


def _ref(n, d, mode):
    f = Fraction(n, d)
    a = abs(f)
    q = int(a)
    r = a - q
    up = r > Fraction(1, 2) or (r == Fraction(1, 2) and (mode == "half_up" or q % 2 == 1))
    m = q + up
    return -m if f < 0 else m


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**7)),
                min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    for mode in ("half_up", "half_even"):
        for wide in (False, True):
            got = [int(r[0]) for r in df.select(round_ratio(F.col("n"), F.col("d"), mode, wide)).collect()]
            assert got == [_ref(n, d, mode) for n, d in pairs]


def test_ties(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 2), (1, 3), (0, 4)], "n long, d long")
    up = [int(r[0]) for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    even = [int(r[0]) for r in df.select(round_ratio(F.col("n"), F.col("d"), "half_even")).collect()]
    assert up == [3, -3, 4, 0, 0]
    assert even == [2, -2, 4, 0, 0]


def test_large_quotients_are_exact(spark):
    n = 2**60 + 1
    df = spark.createDataFrame([(n, 1), (-n, 1), (n, -1), (n, 2), (n + 2, 2)], "n long, d long")
    up = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    even = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), "half_even")).collect()]
    assert up == [n, -n, -n, 2**59 + 1, 2**59 + 2]
    assert even == [n, -n, -n, 2**59, 2**59 + 2]


def test_rounding_stays_short_enough_to_be_compiled(spark):
    plan = spark.range(1).select(round_ratio(F.col("id"), F.lit(7)), round_ratio(F.col("id"), F.lit(7), "half_even"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("id#") < 12


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**15), st.integers(1, 10**6)),
                min_size=1, max_size=40))
def test_offset_from_mean_is_exact(spark, triples):
    from gridlens.functions.rounding import round_offset_from_mean

    df = spark.createDataFrame(triples, "x long, t long, n long")
    got = [int(r[0]) for r in df.select(round_offset_from_mean(F.col("x"), F.col("t"), F.col("n"))).collect()]
    want = []
    for x, t, n in triples:
        f = Fraction(x) - Fraction(t, n)
        a = abs(f)
        q = int(a)
        m = q + (a - q >= Fraction(1, 2))
        want.append(-m if f < 0 else m)
    assert got == want
