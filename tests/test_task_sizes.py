"""The work of one task does not grow with the tables."""

import pytest

from gridlens import session
from gridlens.operators import joins
from gridlens.plans.pipeline import DataSet

SHUFFLES = "spark.sql.shuffle.partitions"


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Ten readings fill a task; the session's own number of tasks is put back afterwards."""
    before = spark.conf.get(SHUFFLES)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    yield
    spark.conf.set(SHUFFLES, before)


def test_shuffles_get_more_tasks_for_more_readings(spark, small_tasks, tmp_path):
    for name, rows in {
        "readings_raw": "select 'B1' building_id, '2023-01-02 03:00:00' ts_raw, 'gaz' energy, '1' value_raw, 'kWh' unit, now() received_at from range(205)",
        "buildings": "select 'B1' building_id", "weather_raw": "select 'M' municipality", "tariffs": "select 'gaz' energy",
    }.items():
        spark.sql(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    DataSet(spark, str(tmp_path))
    assert int(spark.conf.get(SHUFFLES)) == 21
    session.size_tasks(spark, 15)
    assert int(spark.conf.get(SHUFFLES)) == 21


def test_large_weather_is_joined_before_names_are_attached(spark):
    hours = spark.sql("select b building_id, timestamp_ntz'2023-01-02 03:00' ts_h from values ('B1'), ('B2'), ('B3'), ('gone') t(b)")
    # B3 is listed twice, once in a municipality without weather.
    sites = spark.sql("select * from values ('B1', 'M', 'one'), ('B2', 'N', 'two'), ('B3', 'M', 'three'), ('B3', 'N', 'four'), ('B3', 'M', 'five') "
                      "t(building_id, municipality, name)")
    weather = spark.sql("select 'M' municipality, timestamp_ntz'2023-01-02 03:00' ts_h, 1D temperature, 2D humidity, 3D solar, 4D wind, 5D rain")
    dealt = []
    found = [sorted(str(r.asDict()) for r in joins.with_surroundings(
        hours, sites, weather, lambda rows: dealt.append(rows.columns) or rows, limit).select(
        "building_id", "municipality", "name", "temperature", "has_weather").collect()) for limit in (1 << 20, 0)]
    assert found[0] == found[1] and len(found[0]) == 6
    assert "temperature" in dealt[1] and not any("name" in columns for columns in dealt)
