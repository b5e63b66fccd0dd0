"""Every job runs on the small data set with nulls, repeated rows and repeated keys,
and the laws that tie the cleaning reports together hold there."""

import inspect

import pytest

from gridlens.plans import jobs

JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0


def test_cleaning_laws(spark, odd):
    f = {r.stage: r.rows for r in jobs.cleaning_funnel(spark, odd).collect()}
    assert f["input"] == f["removed"] + f["kept"]
    assert f["removed"] == sum(f[k] for k in ("bad_timestamp", "non_numeric", "negative",
                                              "above_10000", "duplicate"))
    assert f["hourly"] <= f["kept"]
    assert jobs.clean_readings_hourly(spark, odd).count() == f["hourly"]
    q = jobs.quarantine_bad_readings(spark, odd)
    assert q.count() == f["removed"]
    per = {r.rows for r in jobs.readings_per_building(spark, odd).collect()}
    assert sum(r.rows for r in jobs.readings_per_building(spark, odd).collect()) == f["input"]
    assert per
