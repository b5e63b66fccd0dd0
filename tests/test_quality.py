"""Approximate profiling stays within its error bound of the exact profile."""

from gridlens.operators import quality
from gridlens.plans import jobs


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    exact = {r.column_name: r for r in jobs.readings_column_profile(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.approx_distinct_profile(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.data_type, a.missing, a.completeness) == (e.data_type, e.missing, e.completeness)
        assert abs(a.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values


def test_column_profile_repeats_no_row(spark):
    rows = spark.createDataFrame([("a", 1), ("", 1), (None, 2), ("a", None)], "s string, n int")
    profile = quality.column_profile(rows)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in profile.collect()] == [("s", "string", 2, 50.0, 2), ("n", "int", 1, 75.0, 2)]
    assert [tuple(r) for r in quality.column_profile(rows.limit(0)).collect()] == [("s", "string", 0, None, 0), ("n", "int", 0, None, 0)]
