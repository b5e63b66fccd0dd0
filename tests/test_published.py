"""Published outputs, stable work folders and stage tables that follow their inputs."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridlens.functions.parsing import is_plain_numeric, parse_number
from gridlens.operators import quality
from gridlens.plans import jobs
from gridlens.plans.pipeline import open_dataset
from gridlens.plans.refresh import refresh
from gridlens.session import work_dir

PUBLISHED = ("segment_stats", "totals_by_rating", "monthly_trend", "anomaly_log", "audit_shortlist")


@pytest.mark.parametrize("name", PUBLISHED)
def test_reports_are_written_as_csv(spark, data_root, name):
    report = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    store = open_dataset(spark, f"{data_root}/sf0.001").store
    written = store.read(f"{name}_csv", fmt="csv")
    assert written.columns == report.columns
    assert written.count() == report.count()


def test_new_files_give_new_stage_tables(spark, data_root, tmp_path):
    for name in ("buildings", "readings_raw", "weather_raw", "tariffs"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet/a.parquet")
    before = jobs.raw_table_shape(spark, str(tmp_path)), open_dataset(spark, str(tmp_path))
    n = before[1].parsed().count()
    assert open_dataset(spark, str(tmp_path)) is before[1]
    shutil.copy(f"{data_root}/sf0.001/readings_raw.parquet", tmp_path / "readings_raw.parquet/b.parquet")
    assert open_dataset(spark, str(tmp_path)).parsed().count() == 2 * n


def test_work_folder_is_the_configured_one():
    # An application's own checkpoint folder lies below the configured one under a random name.
    context = SimpleNamespace(getCheckpointDir=lambda: "/shared/place/1b2c")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: "/shared/place/"), sparkContext=context)
    assert work_dir(session) == "/shared/place"


def test_incomplete_data_stops_the_refresh(spark, data_root, tmp_path):
    with pytest.raises(quality.IncompleteDataError):
        refresh(spark, f"{data_root}/sf0.001", run_dir=str(tmp_path / "run"), enforce_complete=True)
    assert list((tmp_path / "run/completeness_gate").glob("v=*/_SUCCESS"))  # reported before it stopped


def test_numbers_end_with_their_text_and_huge_ones_have_statistics(spark):
    texts = spark.createDataFrame([("eau", "1e30"), ("eau", "2"), ("gaz", "12\n"), ("gaz", "3.50")], "energy string, t string")
    stats = {r["energy"]: r for r in quality.value_stats(texts, parse_number("t")).collect()}
    assert stats["eau"]["mean"] == 5e29
    assert texts.filter(F.col("t") == "12\n").select(is_plain_numeric("t")).first()[0] is False
