"""Streaming jobs give the batch result whatever the micro-batch boundaries,
and resume after a stop without loss or double counting."""

import datetime as dt
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens import session
from gridlens.operators import cleaning
from gridlens.operators.summaries import cost_by_period
from gridlens.sources.dated import DatedTable
from gridlens.streaming import hourly as S
from tests.builders import readings, tariffs

UTC = dt.timezone.utc


def _rows():
    rows = []
    for i in range(240):
        day = 1 + i % 4
        rec = dt.datetime(2023, 1, day, 12, tzinfo=UTC) + dt.timedelta(hours=i)
        rows.append((f"B{i % 3}", f"2023-01-0{day} {i % 24}:{(i * 7) % 60}:00", "gaz",
                     f"{(i * 37) % 500}.{i % 10}5", "kWh", rec))
    # a repeat, a late re-send with a corrected value, and rejected rows
    rows.append(rows[5])
    late = rows[7]
    rows.append((late[0], late[1], late[2], "1.00", late[4], late[5] + dt.timedelta(days=20)))
    rows.append(("B0", "bad", "gaz", "1", "kWh", dt.datetime(2023, 1, 2, tzinfo=UTC)))
    rows.append(("B0", "2023-01-02 00:00:00", "gaz", "ERR", "kWh", dt.datetime(2023, 1, 2, tzinfo=UTC)))
    return rows


def _split_files(spark, raw, parts):
    folder = tempfile.mkdtemp(prefix="gridlens-stream-src-")
    ordered = raw.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at")))
    for b in range(1, parts + 1):
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part-{b}")
    return folder


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hourly_stream_matches_batch_for_any_batches(spark):
    raw = readings(spark, _rows())
    batch = cleaning.hourly_mean(cleaning.clean_readings(raw))
    cols = list(S.HOURLY_OUT.fieldNames())
    for parts in (1, 4):
        src = _split_files(spark, raw, parts)
        base = tempfile.mkdtemp(prefix="gridlens-stream-")
        S.start_hourly(spark, f"{src}/*", f"{base}/hourly", f"{base}/ck",
                       max_files_per_trigger=1).awaitTermination()
        got = S.hourly_table(spark, f"{base}/hourly").read()
        assert _sorted(got, cols) == _sorted(batch, cols)


def test_restart_resumes_without_double_counting(spark):
    raw = readings(spark, _rows())
    src = tempfile.mkdtemp(prefix="gridlens-stream-src-")
    ordered = raw.orderBy("received_at").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], raw.schema).write.parquet(f"{src}/a")
    base = tempfile.mkdtemp(prefix="gridlens-stream-")
    S.start_hourly(spark, f"{src}/*", f"{base}/hourly", f"{base}/ck").awaitTermination()
    spark.createDataFrame(ordered[half:], raw.schema).write.parquet(f"{src}/b")
    S.start_hourly(spark, f"{src}/*", f"{base}/hourly", f"{base}/ck").awaitTermination()
    # Replaying the last batch must not change the table.
    table = S.hourly_table(spark, f"{base}/hourly")
    S.merge_readings(table, S.stream_valid_readings(spark.read.parquet(f"{src}/b")), table.last_change())
    got = S.hourly_table(spark, f"{base}/hourly").read()
    batch = cleaning.hourly_mean(cleaning.clean_readings(raw))
    cols = list(S.HOURLY_OUT.fieldNames())
    assert _sorted(got, cols) == _sorted(batch, cols)


def test_corrections_replace_values_with_latest_policy(spark):
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    raw = readings(spark, [("B1", "2023-01-01 05:00:00", "gaz", "9", "kWh", t),
                           ("B1", "2023-01-01 05:00:00", "gaz", "4", "kWh", t),
                           ("B1", "2023-01-01 05:00:00", "gaz", "12", "kWh", t + dt.timedelta(days=3))])
    src = _split_files(spark, raw, 2)
    base = tempfile.mkdtemp(prefix="gridlens-stream-")
    S.start_hourly(spark, f"{src}/*", f"{base}/hourly", f"{base}/ck", policy="latest",
                   max_files_per_trigger=1).awaitTermination()
    got = S.hourly_table(spark, f"{base}/hourly").read().collect()
    assert [r.consumption for r in got] == [12.0]


def test_quarantine_stream_and_daily_cost(spark):
    raw = readings(spark, _rows())
    src = _split_files(spark, raw, 3)
    base = tempfile.mkdtemp(prefix="gridlens-stream-")
    S.start_quarantine(spark, f"{src}/*", f"{base}/q", f"{base}/qck",
                       max_files_per_trigger=1).awaitTermination()
    q = spark.read.parquet(f"{base}/q")
    assert sorted(r.reason for r in q.collect()) == ["bad_timestamp", "non_numeric"]
    t = tariffs(spark)
    costs = S.daily_cost(t, f"{base}/cost")
    S.start_hourly(spark, f"{src}/*", f"{base}/hourly", f"{base}/cck", max_files_per_trigger=1, derived=costs).awaitTermination()
    got = DatedTable(spark, costs.path, costs.schema).read().withColumnRenamed("date", "period")
    hourly = cleaning.hourly_mean(cleaning.clean_readings(raw))
    from gridlens.operators.joins import with_tariffs
    from gridlens.operators.enrich import cost
    priced = with_tariffs(hourly, t).withColumn("cost", cost())
    want = cost_by_period(priced, "day").drop("grain")
    cols = ["building_id", "energy", "period", "consumption", "cost"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_registered_streams_start_anew_when_a_file_was_rewritten(spark):
    folder = tempfile.mkdtemp(prefix="gridlens-stream-src-")
    rows, schema = _rows(), readings(spark, []).schema
    cols = list(S.HOURLY_OUT.fieldNames())
    for part in (rows[:100], rows[100:]):
        made = tempfile.mkdtemp(prefix="gridlens-stream-src-")
        spark.createDataFrame(readings(spark, part).collect(), schema).coalesce(1).write.parquet(f"{made}/out")
        shutil.copyfile(next(Path(made, "out").glob("part-*")), f"{folder}/readings_raw.parquet")
        want = cleaning.hourly_mean(cleaning.clean_readings(readings(spark, part)))
        assert _sorted(S.stream_hourly_consumption(spark, folder), cols) == _sorted(want, cols)
        assert S.stream_reading_quarantine(spark, folder).count() == (2 if part[-1][3] == "ERR" else 0)


def test_registered_stream_goes_on_with_new_files(spark):
    folder = tempfile.mkdtemp(prefix="gridlens-stream-src-")
    raw = readings(spark, _rows()).orderBy("received_at").collect()
    schema = readings(spark, []).schema
    cols = list(S.HOURLY_OUT.fieldNames())
    for part in (raw[:100], raw[100:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{folder}/readings_raw.parquet")
        got = S.stream_hourly_consumption(spark, folder)
        seen = spark.read.parquet(f"{folder}/readings_raw.parquet")
        assert _sorted(got, cols) == _sorted(cleaning.hourly_mean(cleaning.clean_readings(seen)), cols)
    # Nothing is read twice: the second run added one micro-batch.
    base = S.stream_folder(spark, "hourly", f"{folder}/readings_raw.parquet")
    assert S.hourly_table(spark, f"{base}/hourly").last_change() == 1


def test_rows_of_an_archived_file_stay(spark):
    folder = Path(tempfile.mkdtemp(prefix="gridlens-stream-src-"), "readings_raw.parquet")
    raw = readings(spark, _rows()).orderBy("received_at").collect()
    schema, cols = readings(spark, []).schema, list(S.HOURLY_OUT.fieldNames())
    for name, part in (("a", raw[:100]), ("b", raw[100:])):
        made = tempfile.mkdtemp(prefix="gridlens-stream-src-")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{made}/out")
        folder.mkdir(exist_ok=True)
        shutil.copyfile(next(Path(made, "out").glob("part-*")), folder / f"{name} 1+1.parquet")
        got = _sorted(S.stream_hourly_consumption(spark, str(folder.parent)), cols)
        if name == "a":
            shutil.move(folder / "a 1+1.parquet", made)
    assert got == _sorted(cleaning.hourly_mean(cleaning.clean_readings(readings(spark, _rows()))), cols)


def test_alerts_follow_the_final_value_of_an_hour(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    past = readings(spark, [("B1", f"2023-03-01 {h}:00:00", "gaz", str(10 + h % 2), "kWh") for h in range(24)]
                    + [("B2", f"2023-03-01 {h}:00:00", "gaz", "10", "kWh") for h in range(24)])
    past = cleaning.hourly_mean(cleaning.clean_readings(past))
    rows = [("B1", "2024-03-01 05:00:00", "gaz", "90", "kWh", t),                          # disproved below
            ("B1", "2024-03-01 06:00:00", "gaz", "90", "kWh", t), ("B2", "2024-03-01 06:00:00", "gaz", "90", "kWh", t),
            ("B1", "2024-03-02 06:00:00", "gaz", "11", "kWh", t),
            ("B1", "2023-12-31 06:00:00", "gaz", "90", "kWh", t), ("B3", "2024-03-02 06:00:00", "gaz", "90", "kWh", t),
            ("B1", "2024-03-01 05:00:00", "gaz", "11", "kWh", t + dt.timedelta(days=30))]
    results, seen = [], []
    for parts in (1, 7):
        src, base = _split_files(spark, readings(spark, rows), parts), tempfile.mkdtemp(prefix="gridlens-stream-")
        alerts = S.consumption_alerts(past, f"{base}/alerts", dt.date(2024, 1, 1))
        table = DatedTable(spark, alerts.path, alerts.schema)
        for stop in range(1, parts + 1):  # the stream is stopped and started again after each file
            S.start_hourly(spark, f"{src}/part-[1-{stop}]", f"{base}/hourly", f"{base}/ck", derived=alerts).awaitTermination()
            seen.append({(r.building_id, r.date.day, r.hour) for r in table.read().collect()})
        results.append(_sorted(table.read(), alerts.schema.fieldNames()))
    assert results[0] == results[1]
    assert [r[:6] for r in results[0]] == [("B1", "gaz", "kWh", dt.date(2024, 3, 1), 6, 90.0)]
    assert any(("B1", 1, 5) in s for s in seen)  # it was raised, and withdrawn later


def test_stream_batches_are_merged_by_as_many_tasks_as_they_need(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    batch = spark.range(300).select(
        F.lit("B1").alias("building_id"), F.lit("gaz").alias("energy"), F.lit("kWh").alias("unit"), F.lit(dt.date(2023, 1, 2)).alias("date"),
        F.lit(3).alias("hour"), F.col("id").cast("int").alias("second"), F.lit(0).cast("long").alias("received"), F.lit(20000).cast("long").alias("units"))
    table = S.hourly_table(spark, tempfile.mkdtemp(prefix="gridlens-sizes-"))
    try:
        S.merge_readings(table, batch, 0)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 30
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r.consumption for r in table.read().collect()] == [2.0]
