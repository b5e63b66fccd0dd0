"""Weather repair: range nulling, clipping, resampling and gap filling."""

import datetime as dt


from gridlens.operators import weather
from tests.builders import weather as weather_rows


def test_interpolation_by_position_and_edges(spark):
    ts = [dt.datetime(2023, 1, 1, h) for h in (0, 1, 5, 6, 9, 20)]
    vals = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame([("M", t, v) for t, v in zip(ts, vals)], "municipality string, ts_h timestamp_ntz, temperature double")
    got = [r.temperature for r in weather.interpolate(df, ["temperature"]).orderBy("ts_h").collect()]
    assert got == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_all_null_group_stays_null(spark):
    df = spark.createDataFrame([("M", dt.datetime(2023, 1, 1, h), None) for h in range(3)],
                               "municipality string, ts_h timestamp_ntz, temperature double")
    assert [r.temperature for r in weather.interpolate(df, ["temperature"]).collect()] == [None] * 3


def test_forward_then_backward_fill(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([("M", dt.datetime(2023, 1, 1, h), v) for h, v in enumerate(vals)],
                               "municipality string, ts_h timestamp_ntz, rain double")
    got = [r.rain for r in weather.fill_forward(df, ["rain"]).orderBy("ts_h").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_repairs(spark):
    raw = weather_rows(spark, [
        ("M", "2023-01-01 00:00:00", "-40", -1.0, 500.0, 1.0, 0.0),
        ("M", "2023-01-01 01:00:00", "50", 120.0, -3.0, 1.0, 0.0),
        ("M", "2023-01-01 02:00:00", "80", None, 10.0, 1.0, 0.0),
    ])
    got = weather.repaired_observations(raw).orderBy("ts").collect()
    assert [(r.temperature, r.humidity, r.solar) for r in got] == [
        (-40.0, 0.0, 500.0), (50.0, 100.0, 0.0), (None, None, 10.0)]


def test_sub_hourly_rows_resample_and_repeats_count_once(spark):
    raw = weather_rows(spark, [
        ("M", "2023-01-01 10:00:00", "10,0", 50.0, 100.0, 5.0, 1.0),
        ("M", "2023-01-01 10:00:00", "10,0", 50.0, 100.0, 5.0, 1.0),
        ("M", "2023-01-01 10:15:00", "12.0", 60.0, None, 7.0, 2.0),
        ("M", "2023-01-01 10:30:00", None, None, 200.0, None, None),
    ])
    got = weather.resample_hourly(weather.repaired_observations(raw)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.temperature, r.humidity, r.solar, r.wind, r.rain, r.observations) == (
        11.0, 55.0, 150.0, 6.0, 3.0, 3)


def test_clean_weather_calendar(spark):
    raw = weather_rows(spark, [("M", "2023-12-31 23:00:00", "1", 50.0, 0.0, 1.0, None),
                               ("M", "bad", "1", 50.0, 0.0, 1.0, 0.0)])
    got = weather.clean_weather(raw).collect()
    assert [(r.day, r.month, r.season, r.weekday, r.rain) for r in got] == [
        (dt.date(2023, 12, 31), 12, "Hiver", 6, None)]
