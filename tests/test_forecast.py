"""Held-out accuracy: the forecast is at least as good as the weekday-mean baseline."""

from gridlens.plans import jobs


def test_forecast_beats_weekday_baseline(spark, sf001):
    f = jobs.consumption_forecast(spark, sf001)
    rows = f.collect()
    assert rows and all(r.forecast is not None and r.forecast >= 0 for r in rows)
    assert all(str(r.date) >= "2024-07-01" for r in rows)
    acc = jobs.forecast_accuracy(spark, sf001).collect()[0]
    assert acc.rows == len(rows)
    assert acc.mae <= acc.baseline_mae
