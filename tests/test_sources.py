"""Readers and writers: declared schemas, CSV null tokens, round trips, and the
versioned table store."""

import datetime as dt
import os
import tempfile


from gridlens.schemas import READINGS_RAW, WEATHER_RAW
from gridlens.sources import TableStore, read_csv, read_table, write_csv, write_partitioned
from gridlens.sources.readers import read_inputs, table_path


def test_declared_schema_scan(spark, sf001):
    df = read_table(spark, table_path(sf001, "readings_raw"), READINGS_RAW)
    assert df.schema.simpleString() == READINGS_RAW.simpleString()
    i = read_inputs(spark, sf001)
    assert i.weather_raw.columns == WEATHER_RAW.fieldNames()


def test_csv_null_tokens_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gridlens-csv-")
    rows = [("Ville", "2023-01-01 00:00:00", "NA", 50.0, 1.0, 2.0, 0.0),
            ("Ville", "2023-01-01 01:00:00", "4,5", 51.0, 1.0, 2.0, None),
            ("Ville", "2023-01-01 02:00:00", "null", 52.0, 1.0, 2.0, 0.0)]
    df = spark.createDataFrame(rows, WEATHER_RAW)
    write_csv(df, f"{folder}/w", single_file=True)
    back = read_csv(spark, f"{folder}/w", WEATHER_RAW, null_tokens=("", "NA", "N/A", "null"))
    got = sorted((r.ts_raw, r.temperature, r.rain) for r in back.collect())
    assert got == [("2023-01-01 00:00:00", None, 0.0), ("2023-01-01 01:00:00", "4,5", None),
                   ("2023-01-01 02:00:00", None, 0.0)]


def test_partitioned_write_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gridlens-part-")
    rows = [("B1", "gaz", "kWh", dt.date(2023, 1, d), h, float(d * h)) for d in (1, 2) for h in range(3)]
    df = spark.createDataFrame(rows, "building_id string, energy string, unit string, date date, hour int, consumption double")
    write_partitioned(df, f"{folder}/hourly", files_per_partition=2)
    back = spark.read.parquet(f"{folder}/hourly").select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(os.listdir(f"{folder}/hourly/date=2023-01-01")) == ["energy=gaz"]


def test_store_reads_newest_complete_version(spark):
    root = tempfile.mkdtemp(prefix="gridlens-store-")
    store = TableStore(spark, root)
    assert store.latest("t") is None
    store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    # A version without a completion marker (a stopped write) is never read.
    os.makedirs(f"{root}/t/v=99999999T999999999999-unfinished")
    assert store.latest("t") == second
    assert store.read("t").count() == 5
