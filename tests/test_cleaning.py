"""Readings cleaning: rules, order, deduplication, funnel and quarantine laws."""

import datetime as dt


from gridlens.operators import cleaning
from tests.builders import readings


def test_one_key_in_two_layouts_keeps_smallest_valid_value(spark):
    raw = readings(spark, [("B1", "2023-03-25 05:00:00", "gaz", "-5"),
                           ("B1", "25/03/2023 05:00", "gaz", "7"),
                           ("B1", "2023-03-25T05:00:00", "gaz", "9,5")])
    clean = cleaning.clean_readings(raw).collect()
    assert [(r.ts, r.value) for r in clean] == [(dt.datetime(2023, 3, 25, 5), 7.0)]


def test_range_keeps_both_bounds(spark):
    vals = ["-0.01", "0", "10000", "10000.01", None]
    raw = readings(spark, [("B1", f"2023-01-01 0{i}:00:00", "eau", v) for i, v in enumerate(vals)])
    got = sorted(r.value for r in cleaning.clean_readings(raw).collect())
    assert got == [0.0, 10000.0]


def test_hourly_mean_is_exact_half_up(spark):
    # 0.01 and 0.02 average to 0.015, which rounds half up to 0.02.
    raw = readings(spark, [("B1", "2023-01-01 05:10:00", "gaz", "0.01"),
                           ("B1", "2023-01-01 05:40:00", "gaz", "0,02")])
    got = cleaning.hourly_mean(cleaning.clean_readings(raw)).collect()
    assert [(r.date, r.hour, r.consumption) for r in got] == [(dt.date(2023, 1, 1), 5, 0.02)]


def _funnel(df):
    return {r.stage: r.rows for r in df.collect()}


def test_funnel_balances_and_matches_quarantine(spark):
    rows = [("B1", "2023-01-01 00:00:00", "gaz", "1"), ("B1", "2023-01-01 00:00:00", "gaz", "1"),
            ("B1", "2023-01-01 00:00:00", "gaz", "0.5"), ("B1", "bad", "gaz", "1"),
            ("B1", None, "gaz", "1"), ("B1", "2023-01-01 01:00:00", "gaz", "ERR"),
            ("B1", "2023-01-01 02:00:00", "gaz", "-1"), ("B1", "2023-01-01 03:00:00", "gaz", "20000"),
            ("B2", "01/01/2023 04:00", "eau", "3,5"), ("B2", "2023-01-01 04:00:00", "eau", "3.5")]
    raw = readings(spark, rows)
    f = _funnel(cleaning.cleaning_funnel(raw))
    assert f == {"input": 10, "bad_timestamp": 2, "non_numeric": 1, "negative": 1,
                 "above_10000": 1, "duplicate": 3, "removed": 8, "kept": 2, "hourly": 2}
    q = cleaning.quarantine(raw)
    by_reason = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    assert by_reason == {"bad_timestamp": 2, "non_numeric": 1, "negative": 1,
                         "above_10000": 1, "duplicate": 3}
    assert q.count() + cleaning.clean_readings(raw).count() == raw.count()


def test_post_clean_checks_are_zero(spark):
    raw = readings(spark, [("B1", "2023-01-01 00:00:00", "gaz", "1"),
                           ("B1", "2023-01-01 00:00:00", "gaz", "2")])
    got = {r.rule: r.violations for r in cleaning.post_clean_checks(cleaning.clean_readings(raw)).collect()}
    assert got == {"null_ts": 0, "null_value": 0, "negative_value": 0, "above_10000": 0,
                   "duplicate_keys": 0}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("B%d" % (i % 3), f"2023-01-0{1 + i % 5} {i % 24}:{i % 60}:00", "gaz", f"{i % 97}.{i % 10}5")
            for i in range(300)]
    raw = readings(spark, rows)
    a = sorted(cleaning.hourly_mean(cleaning.clean_readings(raw)).collect())
    b = sorted(cleaning.hourly_mean(cleaning.clean_readings(raw.repartition(7))).collect())
    assert a == b and len(a) > 0


def test_monthly_stats_keeps_unknown_buildings(spark):
    from tests.builders import buildings
    raw = readings(spark, [("B9", "2023-01-01 00:00:00", "gaz", "1"),
                           ("B1", "2023-01-02 00:00:00", "gaz", "3")])
    b = buildings(spark, [("B1", "n", "ecole", "Ville", 100, 2000, "C", 10)])
    got = {r.building_id: r.municipality
           for r in cleaning.monthly_stats(cleaning.clean_readings(raw), b).collect()}
    assert got == {"B9": None, "B1": "Ville"}


def test_checks_keep_the_tasks_of_clean_readings(spark, capsys):
    raw = readings(spark, [("B1", "2023-01-02 03:00:00", "gaz", "1"), ("B2", "2023-01-02 04:00:00", "gaz", "2")])
    clean = cleaning.clean_readings(raw)
    assert {r.violations for r in cleaning.post_clean_checks(clean).collect()} == {0}
    # Readings are dealt out once, by the cleaning itself.
    cleaning.post_clean_checks(clean).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    # Readings made up to break each rule, one of them twice.
    broken = spark.sql("select 'B1' building_id, 'gaz' energy, cast(t as timestamp_ntz) ts, v value "
                       "from values (null, 1D), ('2023-01-02', null), ('2023-01-03', -1D), ('2023-01-04', 10001D), ('2023-01-04', 10002D) r(t, v)")
    found = {r.rule: r.violations for r in cleaning.post_clean_checks(broken).collect()}
    assert found == {"null_ts": 1, "null_value": 1, "negative_value": 1, "above_10000": 2, "duplicate_keys": 1}
