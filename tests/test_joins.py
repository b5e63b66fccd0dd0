"""Size-checked joins and rank-based quantiles give the same rows as their plain forms."""

import numpy as np
from pyspark.sql import functions as F

from gridlens.operators import joins, stats
from gridlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_above_the_bound_are_shuffled_with_equal_rows(spark):
    rows = spark.createDataFrame([(f"B{i % 7}", i) for i in range(50)], "building_id string, n int")
    names = spark.createDataFrame([(f"B{i}", "x" * 500) for i in range(5)], "building_id string, name string")
    small, large = (joins.with_buildings(rows, names, max_broadcast_bytes=limit) for limit in (1 << 20, 2000))
    assert "BroadcastHashJoin" in _plan(small)
    assert joins.bounded_broadcast(names, 2000) is names
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_quantiles_match_numpy_over_many_ranges(spark):
    values = np.random.default_rng(3).integers(0, 400, 3000) / 4
    rows = spark.createDataFrame([("a" if i % 3 else None, float(v)) for i, v in enumerate(values)] + [("one", 2.5), ("none", None)],
                                 "kind string, v double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = {r["kind"]: r for r in stats.exact_percentiles(rows, "kind", "v", shares).collect()}
    assert set(found) == {"a", None, "one"}
    for kind, own in (("a", [v for i, v in enumerate(values) if i % 3]), (None, values[::3]), ("one", [2.5])):
        assert found[kind]["n"] == len(own)
        assert np.allclose(found[kind]["_q"], np.quantile(own, shares))


def test_recent_panels_filter_the_scan_by_a_constant_date(spark, sf001):
    assert "GreaterThanOrEqual(date,20" in _plan(jobs.recent_daily_totals(spark, sf001)).replace(" ", "")


def test_priced_hours_count_once_under_two_tariffs(spark):
    hour = spark.sql("select 'B1' building_id, 'gaz' energy, date'2023-01-02' date, 3 hour, 1.5D consumption")
    tariffs = spark.sql("select 'gaz' energy, date'2023-01-01' valid_from, date'2023-12-31' valid_to, explode(array(1D, 2D)) unit_price")
    for limit in (1 << 20, 10):
        assert joins.with_tariffs(hour, tariffs, "left_semi", limit).collect() == hour.collect()
        assert joins.with_tariffs(hour, tariffs, "inner", limit).agg(F.count("*")).first()[0] == 2
