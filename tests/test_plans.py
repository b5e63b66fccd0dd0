"""Physical plan checks: no Python evaluation, a single shuffle for cleaning,
pushed-down scans."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import stats, summaries
from gridlens.operators.summaries import ranked_all
from gridlens.plans import jobs
from gridlens.plans.pipeline import DataSet
from gridlens.sources.sinks import TableStore


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_readings_hourly", "cleaning_funnel", "enrich_readings",
                                  "anomaly_log", "correlation_matrix", "box_summary_by_type"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_uses_one_hash_shuffle(spark, sf001):
    d = DataSet(spark, sf001)
    plan = d.hourly_plan()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
    assert "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.readings_per_building(spark, sf001))
    assert "ReadSchema: struct<building_id:string>" in plan


def test_cleaning_and_layout_share_one_shuffle(spark, sf001):
    d = DataSet(spark, sf001)
    plan = d.hourly_layout_plan()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan


def test_enrichment_does_not_shuffle_fact_rows(spark, sf001):
    d = DataSet(spark, sf001)
    plan = d.enriched_plan()._jdf.queryExecution().executedPlan().toString()
    # Buildings, weather (small here), tariffs and type means are all broadcast.
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 4


def test_cleaning_job_reads_the_raw_table_and_writes_no_parsed_copy(spark, sf001):
    d = DataSet(spark, sf001, store=TableStore(spark, tempfile.mkdtemp(prefix="gridlens-plans-")))
    assert d.hourly().count() == d.funnel["hourly"] > 0
    assert d.funnel["input"] == d.inputs.readings_raw.count()
    assert d.path("parsed") is None and not d.store.exists("parsed")


@pytest.mark.parametrize("name", ["rating_mismatches", "audit_shortlist", "annual_rating_gaps"])
def test_rankings_number_ranges_of_rows(spark, sf001, monkeypatch, name):
    plans = []
    monkeypatch.setattr(jobs, "_publish", lambda spark, data_dir, name, report: report)
    plans.append(_plan(getattr(jobs, name)(spark, sf001)))
    assert "Window [row_number()" in plans[0]
    assert "Exchange SinglePartition" not in plans[0]


def test_ranks_equal_places_in_order(spark):
    rows = spark.createDataFrame([(i, (i * 37) % 50) for i in range(1000)], "id int, v int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = [(r.v, r.id) for r in ranked_all(rows, order).orderBy("rank").collect()]
    assert got == sorted(((v, i) for i, v in ((i, (i * 37) % 50) for i in range(1000))), key=lambda r: (-r[0], r[1]))


def test_correlations_repeat_no_row(spark, sf001):
    features = jobs.hourly_feature_table(spark, sf001)
    moments = stats.pairwise_moments(features, stats.FEATURES)
    assert "Generate" not in _plan(moments)
    assert moments.agg(F.sum("n")).first()[0] == features.count()


def test_weather_sorts_once_per_direction(spark, sf001):
    plan = _plan(DataSet(spark, sf001).weather_plan())
    assert plan.count("Sort [municipality") == 2


def test_energies_side_by_side_take_one_shuffle(spark):
    rows = spark.sql("select 'B1' building_id, timestamp_ntz'2023-01-02 03:00' ts_h, date'2023-01-02' date, 'ecole' building_type, 'M' municipality, "
                     "1 area_m2, 2 occupants, 3 year_built, 'A' rating, e energy, v consumption from values ('gaz', 1D), ('gaz', 2D), ('eau', 4D) t(e, v)")
    pivot = summaries.energy_pivot_with_attributes(rows)
    assert _plan(pivot).count("Exchange hashpartitioning") == 1
    assert [(r.electricite, r.gaz, r.eau) for r in pivot.collect()] == [(None, 1.5, 4.0)]
