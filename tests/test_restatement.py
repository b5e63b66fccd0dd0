"""Figures as known at past dates, on made-up corrections and on the odd rows."""

import datetime as dt

import pytest

from gridlens.operators import cleaning, restatement
from gridlens.plans import jobs
from gridlens.plans.pipeline import open_dataset
from gridlens.schemas import RAW_TABLES
from tests.builders import readings

UTC = dt.timezone.utc


def received(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


ROWS = [
    ("B1", "2024-01-10 05:00:00", "gaz", "10", "kWh", received(1, 10, 6)),
    ("B1", "2024-01-10 05:00:00", "gaz", "10", "kWh", received(1, 10, 6)),  # an exact repeat
    ("B1", "2024-01-10 05:30:00", "gaz", "20", "kWh", received(1, 10, 6)),
    ("B1", "2024-01-10 05:30:00", "gaz", "30", "kWh", received(2, 5, 23)),  # corrected before the books closed
    ("B1", "2024-01-10 05:00:00", "gaz", "50", "kWh", received(2, 6)),      # and after
    ("B1", "2024-01-11 00:00:00", "gaz", "7", "kWh", received(2, 20)),      # a late reading
    ("B2", "2024-01-11 00:00:00", "eau", "3", "m3", received(2, 20)),
]


def test_only_corrections_in_time_count_at_close(spark):
    got = {r.building_id: tuple(r[4:]) for r in restatement.monthly_restatement(cleaning.parse_readings(readings(spark, ROWS))).collect()}
    assert got == {"B1": (20.0, 47.0, 27.0, 1, 2), "B2": (None, 3.0, None, 0, 1)}


def test_history_has_a_row_per_value_and_span(spark):
    back = [("B3", "2024-01-01 00:00:00", "gaz", v, "kWh", received(1, d, h))
            for v, d, h in (("1", 2, 0), ("9", 3, 1), ("1", 3, 5), ("4", 4, 0), ("1", 7, 0))]  # the 9 was undone the same day
    rows = restatement.value_history(cleaning.parse_readings(readings(spark, ROWS + back))).collect()
    spans = sorted((r.building_id, r.date.day, r.known_from, r.known_to or dt.date.max, r.consumption) for r in rows)
    day = lambda month, d: dt.date(2024, month, d)
    assert spans == [
        ("B1", 10, day(1, 10), day(2, 5), 15.0), ("B1", 10, day(2, 5), day(2, 6), 20.0), ("B1", 10, day(2, 6), dt.date.max, 40.0),
        ("B1", 11, day(2, 20), dt.date.max, 7.0), ("B2", 11, day(2, 20), dt.date.max, 3.0),
        ("B3", 1, day(1, 2), day(1, 4), 1.0), ("B3", 1, day(1, 4), day(1, 7), 4.0), ("B3", 1, day(1, 7), dt.date.max, 1.0)]


def test_history_reproduces_past_tables(spark, odd):
    parsed = cleaning.parse_readings(spark.read.parquet(f"{odd}/readings_raw.parquet"))
    history = jobs.hourly_value_history(spark, odd)
    keys = list(restatement.HOUR)
    middle = parsed.selectExpr("percentile_approx(unix_date(to_date(received_at)), array(0.3, 0.7))").first()[0]
    for known in (*(dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in middle), dt.date(2030, 1, 1)):
        past = parsed.filter(f"to_date(received_at) <= date'{known}'")
        want = (restatement._received(past).groupBy(*keys, "ts").agg(restatement._last().alias("v"))
                .groupBy(*keys).agg(cleaning.exact_mean("v").alias("consumption")))
        got = history.filter(f"known_from <= date'{known}' and (known_to is null or known_to > date'{known}')").select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()


@pytest.mark.parametrize("job", [jobs.monthly_restatement, jobs.hourly_value_history])
def test_no_parsed_copy_of_all_readings_is_written(spark, tmp_path, job):
    readings(spark, ROWS).write.parquet(f"{tmp_path}/readings_raw.parquet")
    for name in ("buildings", "weather_raw", "tariffs"):
        spark.createDataFrame([], RAW_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() > 0
    assert open_dataset(spark, str(tmp_path)).path("parsed") is None
