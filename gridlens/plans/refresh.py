"""The whole flow as one resumable job: raw tables to cleaned, enriched, summary,
anomaly and dashboard outputs.

Every output is a table in a run folder. A table is complete once Spark's
``_SUCCESS`` marker is written; running again with the same run folder skips
complete tables and reads them back, so a stopped run resumes where it stopped
and later steps start from the stored stage tables rather than from raw data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.parsing import DAY_FIRST_LAYOUTS
from gridlens.operators import anomalies, cleaning, dashboard, quality, stats, summaries
from gridlens.plans.pipeline import DataSet, store_for
from gridlens.sources.sinks import TableStore
from gridlens.sources.views import register_views

log = logging.getLogger("gridlens")

# Dashboard panels built from the enriched table.
PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "panel_recent_daily_totals": dashboard.recent_daily_totals,
    "panel_top_intensity_buildings": dashboard.top_intensity_buildings,
    "panel_trailing_cost_share": dashboard.trailing_cost_share,
    "panel_intensity_by_rating": summaries.intensity_by_rating,
    "panel_municipal_cost_matrix": dashboard.municipal_cost_matrix,
    "panel_savings_by_rating": lambda e: dashboard.savings_by_rating(dashboard.building_savings(e)),
}

# Summary tables published as header CSV.
CSV_SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "segment_stats": summaries.segment_stats,
    "building_totals": summaries.building_totals,
    "totals_by_rating": summaries.totals_by_rating,
    "monthly_trend": summaries.monthly_trend,
    "seasonal_mean": summaries.seasonal_mean,
    "rating_comparison": summaries.rating_comparison,
    "correlation_matrix": lambda e: stats.correlation_matrix(summaries.hourly_feature_table(e)),
    "anomaly_log": anomalies.anomaly_log,
    "audit_shortlist": lambda e: anomalies.audit_shortlist(anomalies.audit_scorecard(e)),
}


def _step(store: TableStore, name: str, build: Callable[[], DataFrame], fmt: str = "parquet",
          single_file: bool = False) -> str:
    done = store.latest(name)
    if done:
        log.info("step %s already complete: %s", name, done)
        return done
    path = store.write(build(), name, fmt=fmt, single_file=single_file)
    log.info("step %s written: %s", name, path)
    return path


# Summaries with rows per reading or building: written by as many tasks as hold them.
GROWING = {"anomaly_log", "building_totals", "audit_shortlist"}


def build_panels(store: TableStore, enriched: DataFrame) -> dict[str, str]:
    """Write the six dashboard panel tables; returns their paths."""
    return {name: _step(store, name, lambda f=f: f(enriched), single_file=True)
            for name, f in PANELS.items()}


def outputs_report(spark: SparkSession, paths: dict[str, tuple[str, str]]) -> DataFrame:
    """(table, format, path, rows) of written outputs, counted from the files."""
    parts = []
    for name, (fmt, path) in paths.items():
        reader = spark.read.option("header", True)
        df = reader.csv(path) if fmt == "csv" else spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None,
            layouts=DAY_FIRST_LAYOUTS, files_per_partition: int | None = None,
            enforce_complete: bool = False) -> DataFrame:
    """Run every job in order into ``run_dir`` (resuming it) and report the outputs.

    Without ``run_dir`` the run folder is derived from the data folder and the
    time layouts, so a rerun over the same inputs resumes; pass a new folder
    (for example one per delivery) to start afresh.
    """
    run_dir = run_dir or f"{store_for(spark, data_dir, layouts).root}/run"
    store = TableStore(spark, run_dir)
    d = DataSet(spark, data_dir, layouts, store=store, files_per_partition=files_per_partition,
                resume=True)
    written: dict[str, tuple[str, str]] = {}

    d.parsed()  # the audits below need it, so the hourly table starts from it too
    d.hourly()
    written["hourly"] = ("parquet", d.path("hourly"))
    if d.funnel:
        log.info("cleaning funnel: %s", d.funnel)
    written["parsed"] = ("parquet", d.path("parsed"))
    written["quarantine"] = ("parquet", _step(store, "quarantine",
                                             lambda: cleaning.quarantine(d.parsed(), d.layouts)))
    written["audit"] = ("parquet", _step(store, "audit", lambda: quality.audit_readings(d.parsed()),
                                         single_file=True))
    written["post_clean_checks"] = ("parquet", _step(
        store, "post_clean_checks", lambda: cleaning.post_clean_checks(d.clean_readings()),
        single_file=True))
    d.weather()
    written["weather"] = ("parquet", d.path("weather"))
    e = d.enriched()
    written["enriched"] = ("parquet", d.path("enriched"))
    written["enriched_csv"] = ("csv", _step(store, "enriched_csv", lambda: e, fmt="csv"))

    register_views({"municipal_totals": d.municipal_totals()})
    written["municipal_totals"] = ("parquet", d.path("municipal_totals"))

    for name, f in CSV_SUMMARIES.items():
        written[name] = ("csv", _step(store, name, lambda f=f: f(e), fmt="csv",
                                      single_file=name not in GROWING))
    for name, path in build_panels(store, e).items():
        written[name] = ("parquet", path)

    gate = quality.missing_report(e)
    written["completeness_gate"] = ("parquet", _step(store, "completeness_gate", lambda: gate,
                                                     single_file=True))
    if enforce_complete:
        quality.require_complete(e)
    return outputs_report(spark, written)
