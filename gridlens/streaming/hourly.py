"""Continuous hourly and daily tables from streamed raw readings.

Readings are parsed and filtered with the batch cleaning rules. Each micro-batch is merged
into a stored hourly table by key: the dates it touches are read, merged and replaced. Every
hour keeps the readings that it was made from (at most 3,600 seconds, however many arrive), so
a reading that comes weeks late, a repeat or a correction changes its hour as if all had
come at once. Costs and alerts are tables derived from the hours of the same dates.

A micro-batch replayed after a restart has the number of a change already merged and is
passed over, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from gridlens.functions.parsing import DAY_FIRST_LAYOUTS
from gridlens.functions.rounding import cents, round_ratio, to_scaled
from gridlens.operators import cleaning
from gridlens.operators.enrich import cost
from gridlens.operators.joins import materialised_aggregate, with_tariffs
from gridlens.operators.summaries import total
from gridlens.plans.pipeline import open_dataset
from gridlens.schemas import READINGS_RAW, TARIFFS
from gridlens.session import prepare_session, size_tasks, work_dir
from gridlens.sources.dated import DatedTable, spread
from gridlens.sources.readers import read_table, table_path
from gridlens.sources.sinks import list_files, match_paths

HOURLY_KEY = ("building_id", "energy", "unit", "date", "hour")
HOURLY_OUT = StructType([
    StructField("building_id", StringType()), StructField("energy", StringType()),
    StructField("unit", StringType()), StructField("date", DateType()),
    StructField("hour", IntegerType()), StructField("consumption", DoubleType()),
])
READING = StructType([StructField("second", IntegerType()), StructField("received", LongType()),
                      StructField("units", LongType())])
HOURLY_ROWS = StructType([*HOURLY_OUT, StructField("readings", ArrayType(READING))])
COSTS = StructType([
    StructField("building_id", StringType()), StructField("energy", StringType()), StructField("date", DateType()),
    StructField("consumption", DoubleType()), StructField("cost", DoubleType()),
])


@dataclass(frozen=True)
class DerivedTable:
    """Where a table made from hourly rows is kept, and how it is made from all hours of some dates."""

    path: str
    schema: StructType
    make: Callable[[DataFrame], DataFrame]


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings as a stream of Parquet files: a folder that new files land
    in, or a single ``.parquet`` file (read through a one-file glob, since the
    file source lists folders or patterns)."""
    reader = spark.readStream.schema(READINGS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_valid_readings(stream: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Rows passing the four row rules, with their hour, second of the hour, received time
    and value in whole units."""
    parsed = cleaning.parse_readings(stream, layouts)
    ok = cleaning.keep(parsed, cleaning.reject_reason().isNull())
    t = F.col("ts")
    return ok.select(
        "building_id", "energy", "unit", F.to_date(t).alias("date"), F.hour(t).alias("hour"),
        (F.minute(t) * 60 + F.second(t)).alias("second"), F.unix_micros("received_at").alias("received"),
        cents("value", cleaning.VALUE_SCALE).alias("units"))


def merge_readings(table: DatedTable, batch: DataFrame, batch_id: int, policy: str = "smallest") -> list[dt.date]:
    """Merge valid readings into the stored hourly table and return the dates that changed.

    ``policy`` ``smallest`` keeps the smallest value per reading time (cleaning rule);
    ``latest`` keeps the last received (corrections replace values; among rows received
    together, the smallest). A batch that is replayed changes nothing.
    """
    if batch_id <= table.last_change():
        return table.dates_of(batch_id)
    batch.persist()
    days = {r.date: r.n for r in batch.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    stored = table.read(days)
    known = stored.select(*HOURLY_KEY, F.inline("readings"))
    n_rows = sum(days.values()) + stored.count()
    size_tasks(batch.sparkSession, n_rows)
    every = spread(batch.unionByName(known), n_rows, len(days), ("building_id", "hour"))
    if policy == "latest":
        best = F.max(F.struct("received", (-F.col("units")).alias("_u")))
        received, units = best["received"], -best["_u"]
    else:
        received, units = F.max("received"), F.min("units")
    kept = every.groupBy(*HOURLY_KEY, "_bucket", "second").agg(received.alias("received"), units.alias("units"))
    mean = to_scaled(round_ratio(F.sum("units"), F.count("units") * 10 ** (cleaning.VALUE_SCALE - 2)), 2)
    hours = kept.groupBy(*HOURLY_KEY, "_bucket").agg(
        mean.alias("consumption"), F.collect_list(F.struct("second", "received", "units")).alias("readings"))
    table.replace(hours.drop("_bucket"), days, batch_id)
    batch.unpersist()
    return list(days)


def hourly_table(spark: SparkSession, path: str) -> DatedTable:
    """The stored hourly table; ``readings`` are what its hours were made from."""
    return DatedTable(spark, path, HOURLY_ROWS)


def start_hourly(spark: SparkSession, source: str, path: str, checkpoint: str, layouts=DAY_FIRST_LAYOUTS,
                 policy: str = "smallest", max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str = "1 minute", derived: DerivedTable | None = None) -> StreamingQuery:
    """Start maintaining the hourly table under ``path`` from raw reading files under ``source``.

    A ``derived`` table is made anew for each date on which hours changed, so its rows
    appear, change and vanish with the hours that they stand for.
    """
    prepare_session(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        hourly = hourly_table(batch.sparkSession, path)
        dates = merge_readings(hourly, batch, batch_id, policy)
        if derived is not None:
            table = DatedTable(batch.sparkSession, derived.path, derived.schema)
            if batch_id > table.last_change():
                table.replace(derived.make(hourly.read(dates).select(*HOURLY_KEY, "consumption")), dates, batch_id)

    readings = stream_valid_readings(read_stream(spark, source, max_files_per_trigger), layouts)
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def daily_cost(tariffs: DataFrame, path: str) -> DerivedTable:
    """Cost and consumption per building, energy and day: hours priced with every valid tariff."""
    def make(hours: DataFrame) -> DataFrame:
        priced = with_tariffs(hours, tariffs).withColumn("cost", cost())
        return (priced.groupBy("building_id", "energy", "date")
                .agg(total("consumption").alias("consumption"), total("cost", 3).alias("cost")))

    return DerivedTable(path, COSTS, make)


def consumption_alerts(past: DataFrame, path: str, first_day: dt.date, threshold: float = 3.0) -> DerivedTable:
    """Hours from ``first_day`` on that lie more than ``threshold`` sample standard deviations
    above their meter's mean over the hours in ``past``. Meters that never varied raise none."""
    meter = ("building_id", "energy", "unit")
    level = materialised_aggregate(past.groupBy(*meter).agg(F.avg("consumption").alias("_mean"), F.stddev_samp("consumption").alias("_sd")))

    def make(hours: DataFrame) -> DataFrame:
        recent = hours.filter(F.col("date") >= F.lit(first_day)).join(level.filter("_sd > 0"), list(meter))
        zscore = (F.col("consumption") - F.col("_mean")) / F.col("_sd")
        return recent.select(*HOURLY_KEY, "consumption", zscore.alias("zscore")).filter(F.col("zscore") > threshold)

    return DerivedTable(path, StructType([*HOURLY_OUT, StructField("zscore", DoubleType())]), make)


def start_quarantine(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     layouts=DAY_FIRST_LAYOUTS, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Divert rows failing a row rule to a Parquet sink with their first failed rule.

    The file sink commits each micro-batch once through its metadata log, so a
    restart neither loses nor repeats quarantined rows.
    """
    prepare_session(spark)
    parsed = cleaning.parse_readings(read_stream(spark, source, max_files_per_trigger), layouts)
    bad = cleaning.keep(parsed.select(*cleaning.RAW_COLUMNS, "_task",
                                      cleaning.reject_reason().alias("reason")),
                        F.col("reason").isNotNull())
    writer = (bad.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _plain(path: Column) -> Column:
    return F.regexp_replace(path, "^file:/+", "/")


def _was_rewritten(spark: SparkSession, folder: str, files: DataFrame, noted: DataFrame) -> bool:
    """Whether a file that the streams in ``folder`` have read is there with another length or
    time of change. Checkpoints hold the times. Files that are gone have not changed: what was
    read from them stays."""
    logs = f"{folder}/*checkpoint/sources/0/*"
    if not match_paths(spark, logs):
        return False
    entry = F.from_json("value", "path string, timestamp long").alias("file")
    lines = spark.read.text(logs).filter(F.col("value").startswith("{")).select(entry)
    # Paths in checkpoints are encoded as in URLs, but for plus signs.
    path = _plain(F.url_decode(F.replace("file.path", F.lit("+"), F.lit("%2B"))))
    read = files.join(lines.select(path.alias("path"), "file.timestamp"), "path")
    return not (read.filter("time <> timestamp").isEmpty()
                and read.join(noted.withColumnRenamed("length", "was"), "path").filter("length <> was").isEmpty())


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a continuous table under the session's work folder.

    A restart over ``source`` goes on in the same folder with the files that are new, and
    files that were archived keep their rows. A stream never reads a path twice, so once a
    file that was read has been rewritten, the table starts anew in the next folder. Lengths
    of files are noted before each start, since some stores keep only coarse times.
    """
    root = f"{work_dir(spark)}/gridlens/streams/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    files = spark.createDataFrame(list_files(spark, source), "path string, length long, time long").withColumn("path", _plain("path"))
    number = max((int(p.rsplit("/", 1)[1]) for p in match_paths(spark, f"{root}/*")), default=0)
    lengths, none = f"{root}/{number}/lengths", files.select("path", "length").limit(0)
    noted = spark.read.parquet(lengths) if match_paths(spark, f"{lengths}/_SUCCESS") else none
    if _was_rewritten(spark, f"{root}/{number}", files, noted):
        number, noted = number + 1, none
    new = files.select("path", "length").join(noted, ["path", "length"], "left_anti")
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(f"{root}/{number}/lengths")
    return f"{root}/{number}"


def _source_of(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/readings_raw.parquet"


def stream_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly stream over the whole raw table and return the resulting table."""
    base = stream_folder(spark, "hourly", _source_of(data_dir))
    start_hourly(spark, _source_of(data_dir), f"{base}/hourly", f"{base}/checkpoint").awaitTermination()
    return hourly_table(spark, f"{base}/hourly").read().select(*HOURLY_OUT.fieldNames())


def incremental_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings into the hourly table with corrections replacing earlier values."""
    base = stream_folder(spark, "merge", _source_of(data_dir))
    start_hourly(spark, _source_of(data_dir), f"{base}/hourly", f"{base}/checkpoint", policy="latest").awaitTermination()
    return hourly_table(spark, f"{base}/hourly").read().select(*HOURLY_OUT.fieldNames())


def stream_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert rows that fail a rule, while the others go on to an hourly table, and return the diverted ones."""
    base = stream_folder(spark, "quarantine", _source_of(data_dir))
    running = [start_quarantine(spark, _source_of(data_dir), f"{base}/sink", f"{base}/checkpoint"),
               start_hourly(spark, _source_of(data_dir), f"{base}/hourly", f"{base}/hourly-checkpoint")]
    for query in running:
        query.awaitTermination()
    return spark.read.parquet(f"{base}/sink").select(*cleaning.RAW_COLUMNS, "reason")


def _run_derived(spark: SparkSession, data_dir: str, base: str, derived: DerivedTable) -> DataFrame:
    start_hourly(spark, _source_of(data_dir), f"{base}/hourly", f"{base}/checkpoint", derived=derived).awaitTermination()
    return DatedTable(spark, derived.path, derived.schema).read()


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly stream and keep daily costs beside it."""
    base = stream_folder(spark, "daily_cost", _source_of(data_dir))
    tariffs = read_table(spark, table_path(data_dir, "tariffs"), TARIFFS)
    return _run_derived(spark, data_dir, base, daily_cost(tariffs, f"{base}/cost")).withColumnRenamed("date", "period")


def stream_consumption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly stream and keep alerts of hours in 2024 far above their meter's level of 2023."""
    base = stream_folder(spark, "alerts", _source_of(data_dir))
    past = open_dataset(spark, data_dir).hourly().filter("date between date'2023-01-01' and date'2023-12-31'")
    return _run_derived(spark, data_dir, base, consumption_alerts(past, f"{base}/alerts", dt.date(2024, 1, 1)))
