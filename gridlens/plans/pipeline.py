"""The staged flow: raw readings to hourly, raw weather to clean weather, both to
the enriched table.

``DataSet`` writes each stage table once per Spark application into the work
folder (``spark.checkpoint.dir``) and reads it back. Downstream reports start
from the written table, so a lost executor costs a re-read of Parquet, not a
re-run of parsing, cleaning and joins, and the stages are computed only once.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.parsing import DAY_FIRST_LAYOUTS
from gridlens.operators import cleaning, weather
from gridlens.operators.enrich import ENRICHED_COLUMNS, enrich
from gridlens.schemas import RAW_TABLES
from gridlens.session import prepare_session, size_tasks, work_dir
from gridlens.sources.readers import RawInputs, read_inputs, read_table, table_path
from gridlens.sources.sinks import TableStore, list_files

log = logging.getLogger("gridlens")

HOURLY_COLUMNS = ("building_id", "energy", "unit", "date", "hour", "consumption")
# Target number of readings per file of the hourly table.
ROWS_PER_FILE = 2_000_000

_OPEN: dict[tuple, "DataSet"] = {}


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the raw tables is added, removed or rewritten."""
    files = sorted(f for name in RAW_TABLES for f in list_files(spark, table_path(data_dir, name)))
    return hashlib.sha1(repr(files).encode()).hexdigest()


def store_for(spark: SparkSession, data_dir: str, layouts=DAY_FIRST_LAYOUTS) -> TableStore:
    """Table store of one state of a data set under the session's work folder."""
    key = f"{data_dir.rstrip('/')}|{'/'.join(layouts)}|{input_fingerprint(spark, data_dir)}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_dir(spark)}/gridlens/{tag}")


def _rule_counts() -> list:
    return [F.count(F.lit(1)).alias("input"), *[F.count_if(F.col("reason") == r).alias(r) for r in cleaning.REJECT_REASONS]]


class DataSet:
    """Raw inputs of one folder and their stage tables."""

    def __init__(self, spark: SparkSession, data_dir: str, layouts=DAY_FIRST_LAYOUTS,
                 store: TableStore | None = None, files_per_partition: int | None = None,
                 resume: bool = False):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.layouts = tuple(layouts)
        self.n_readings = read_table(spark, table_path(data_dir, "readings_raw"), RAW_TABLES["readings_raw"]).count()
        size_tasks(spark, self.n_readings)
        self.inputs: RawInputs = read_inputs(spark, data_dir)
        self.store = store or store_for(spark, data_dir, self.layouts)
        self.files_per_partition = files_per_partition
        self.funnel: dict | None = None
        self._paths: dict[str, str] = {}
        self._frames: dict[str, DataFrame] = {}
        if resume:
            # Stage tables completed by an earlier, stopped run are reused.
            for name in ("parsed", "hourly", "weather", "enriched", "municipal_totals"):
                done = self.store.latest(name)
                if done:
                    self._paths[name] = done

    # Lazy stage plans ---------------------------------------------------
    def clean_readings(self) -> DataFrame:
        return cleaning.clean_readings(self.parsed(), self.layouts)

    def hourly_plan(self) -> DataFrame:
        return cleaning.hourly_mean(self.clean_readings())

    def weather_plan(self) -> DataFrame:
        return weather.clean_weather(self.inputs.weather_raw, self.layouts)

    def enriched_plan(self, deal_out: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        i = self.inputs
        return enrich(self.hourly(), i.buildings, self.weather(), i.tariffs, columns=(*ENRICHED_COLUMNS, "has_weather"),
                      deal_out=deal_out)

    # Materialised stages ------------------------------------------------
    def _read(self, name: str) -> DataFrame:
        # One DataFrame per stage table: its file index (the listing of a
        # partitioned folder tree) is built once and shared by every report.
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self._paths[name])
        return self._frames[name]

    def parsed(self) -> DataFrame:
        """Raw readings with parsed ``ts``, ``value`` and first failed rule
        (``reason``), written once for the reports that need them. The rule counts are observed during the write."""
        if "parsed" not in self._paths:
            raw_obs = Observation("raw")
            p = cleaning.parsed_with_reason(self.inputs.readings_raw, self.layouts)
            p = p.observe(raw_obs, *_rule_counts())
            self._paths["parsed"] = self.store.write(p, "parsed")
            self._raw_counts = raw_obs.get
        return self._read("parsed")

    def files_per_folder(self) -> int:
        """Files per date-energy folder of the hourly table: the given number, or one per
        ``ROWS_PER_FILE`` readings that an energy sends on an average day. Readings arrive
        soon after their time, so days of arrival tell that without parsing anything."""
        if self.files_per_partition:
            return self.files_per_partition
        day = F.to_date("received_at")
        n, days = (self.inputs.readings_raw.groupBy(day, "energy").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.sum("n"), F.count(F.lit(1))).first())
        return max(1, math.ceil((n or 0) / max(1, days) / ROWS_PER_FILE))

    def valid_readings(self, observation: Observation | None = None) -> DataFrame:
        """Readings that pass the row rules: parsed on the way from the raw table, or taken from
        the parsed one if a report has written it."""
        if "parsed" in self._paths:
            return self.parsed().filter(F.col("reason").isNull())
        p = cleaning.parse_readings(self.inputs.readings_raw, self.layouts).select("*", cleaning.reject_reason().alias("reason"))
        if observation is not None:
            p = p.observe(observation, *_rule_counts())
        return cleaning.keep(p, F.col("reason").isNull())

    def hourly_layout_plan(self, kept_obs: Observation | None = None,
                           hourly_obs: Observation | None = None,
                           raw_obs: Observation | None = None) -> DataFrame:
        """Hourly rows clustered for the partitioned write (see :meth:`hourly`)."""
        buckets = self.files_per_folder()
        valid = self.valid_readings(raw_obs)
        valid = valid.select("*", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
        valid = valid.select("*", F.pmod(F.xxhash64("building_id", "hour"), F.lit(buckets))
                             .alias("_bucket"))
        layout = ("date", "energy", "_bucket")
        valid = valid.repartition(*layout)
        kept = (valid.groupBy(*layout, "building_id", "hour", "unit", "ts")
                .agg(F.min("value").alias("value")))
        if kept_obs is not None:
            kept = kept.observe(kept_obs, F.count(F.lit(1)).alias("kept"))
        hourly = (kept.groupBy(*layout, "building_id", "unit", "hour")
                  .agg(cleaning.exact_mean("value").alias("consumption")))
        if hourly_obs is not None:
            hourly = hourly.observe(hourly_obs, F.count(F.lit(1)).alias("hourly"))
        return hourly.drop("_bucket")

    def hourly(self) -> DataFrame:
        """Hourly table, written partitioned by date and energy.

        Valid readings are clustered once on (date, energy, bucket), the bucket
        hashing (building, hour) into the folder's file count: deduplication,
        the hourly mean and the partitioned write all run inside that single
        shuffle, each task writing whole folder parts, and a building reporting
        many times an hour is spread over buckets by hour. The funnel counts are
        observed during the writes and logged (indicative if tasks are retried;
        the funnel report computes them exactly).
        """
        if "hourly" not in self._paths:
            kept_obs, hourly_obs, raw_obs = Observation("kept"), Observation("hourly"), Observation("raw")
            parsed_before = "parsed" in self._paths
            hourly = self.hourly_layout_plan(kept_obs, hourly_obs, raw_obs)
            path = self.store.new_version("hourly")
            (hourly.write.partitionBy("date", "energy")
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))
            self._paths["hourly"] = self.store.latest("hourly") or path
            raw_counts = getattr(self, "_raw_counts", {}) if parsed_before else raw_obs.get
            f = {**raw_counts, **kept_obs.get, **hourly_obs.get}
            if "input" in f:
                f["duplicate"] = f["input"] - sum(f[r] for r in cleaning.REJECT_REASONS) - f["kept"]
                f["removed"] = f["input"] - f["kept"]
            self.funnel = f
            log.info("cleaning funnel: %s", f)
        return self._read("hourly").select(*HOURLY_COLUMNS)

    def weather(self) -> DataFrame:
        if "weather" not in self._paths:
            self._paths["weather"] = self.store.write(self.weather_plan(), "weather")
        return self._read("weather")

    def enriched(self, *more: str) -> DataFrame:
        """The enriched table (with ``has_weather`` on request), written in a folder per year
        and month, so that reports on recent months read only these. Spark deals the rows out
        so that folders get files of a good size, however large a month is."""
        if "enriched" not in self._paths:
            path = self.store.new_version("enriched")
            months = self.enriched_plan(lambda rows: rows.hint("rebalance", "year", "month"))
            months.write.partitionBy("year", "month").parquet(path)
            self._paths["enriched"] = self.store.latest("enriched") or path
        return self._read("enriched").select(*ENRICHED_COLUMNS, *more)

    def municipal_totals(self) -> DataFrame:
        """Total hourly consumption (half up, 3 decimals) and distinct buildings per
        municipality, building type, energy and unit, written once."""
        if "municipal_totals" not in self._paths:
            from gridlens.operators.joins import with_buildings
            from gridlens.operators.summaries import total

            rows = with_buildings(self.hourly(), self.inputs.buildings,
                                  cols=["municipality", "building_type"])
            totals = (rows.groupBy("municipality", "building_type", "energy", "unit")
                      .agg(F.round(total(), 3).alias("total"),
                           F.count_distinct("building_id").alias("buildings")))
            self._paths["municipal_totals"] = self.store.write(totals, "municipal_totals")
        return self._read("municipal_totals")

    def path(self, name: str) -> str | None:
        return self._paths.get(name)


def open_dataset(spark: SparkSession, data_dir: str, layouts=DAY_FIRST_LAYOUTS) -> DataSet:
    """The data set of a folder, shared by all jobs of this Spark application until
    its input files change."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), tuple(layouts),
           input_fingerprint(spark, data_dir))
    if key not in _OPEN:
        _OPEN[key] = DataSet(spark, data_dir, layouts)
    size_tasks(spark, _OPEN[key].n_readings)
    return _OPEN[key]
