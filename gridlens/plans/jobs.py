"""One function per report or table, each taking (spark, data_dir).

``data_dir`` holds ``buildings``, ``readings_raw``, ``weather_raw`` and
``tariffs`` as Parquet. Stage tables (hourly, weather, enriched) are written
once per application by :class:`gridlens.plans.pipeline.DataSet`; reports are
lazy DataFrames over them. Jobs whose output is a published table also write it
(Parquet or header CSV) to the data set's table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.parsing import parse_number
from gridlens.operators import anomalies, cleaning, comparisons, dashboard, load, quality, restatement, stats, summaries, weather
from gridlens.operators.joins import bounded_broadcast, with_buildings, with_tariffs
from gridlens.plans.pipeline import HOURLY_COLUMNS, open_dataset
from gridlens.schemas import RAW_TABLES
from gridlens.sources.readers import read_table, table_path
from gridlens.sources.views import register_views


def _publish(spark: SparkSession, data_dir: str, name: str, report: DataFrame) -> DataFrame:
    """Compute a report once, write it as Parquet and as header CSV, and return it
    from the written table."""
    store = open_dataset(spark, data_dir).store
    table = spark.read.parquet(store.write(report, name))
    store.write(table, f"{name}_csv", fmt="csv")
    return table


# Readings: cleaning and audits --------------------------------------------


def clean_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean consumption from cleaned raw readings, written as Parquet
    partitioned by date and energy (the cleaning funnel is logged)."""
    return open_dataset(spark, data_dir).hourly()


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed at each cleaning rule, rows kept and hourly rows."""
    d = open_dataset(spark, data_dir)
    return cleaning.cleaning_funnel(d.parsed(), d.layouts)


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw row with its first failed rule, written beside the clean output."""
    d = open_dataset(spark, data_dir)
    path = d.store.write(cleaning.quarantine(d.parsed(), d.layouts), "quarantine")
    return spark.read.parquet(path)


def post_clean_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.post_clean_checks(open_dataset(spark, data_dir).clean_readings())


def daily_mean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_mean(open_dataset(spark, data_dir).clean_readings())


def monthly_building_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return cleaning.monthly_stats(d.clean_readings(), d.inputs.buildings)


def _hourly_with_buildings(spark, data_dir, cols) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return with_buildings(d.hourly(), d.inputs.buildings, cols=cols)


def _priced_hourly(spark, data_dir) -> DataFrame:
    """Hourly rows that at least one tariff covers, each once."""
    d = open_dataset(spark, data_dir)
    return with_tariffs(d.hourly(), d.inputs.tariffs, how="left_semi")


def municipal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hourly consumption and buildings per municipality, type, energy and
    unit; written as Parquet and registered as the ``municipal_totals`` view."""
    out = open_dataset(spark, data_dir).municipal_totals()
    register_views({"municipal_totals": out})
    return out


TOP_SEGMENTS_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, municipality ASC NULLS FIRST,
                          building_type ASC NULLS FIRST, energy ASC NULLS FIRST,
                          unit ASC NULLS FIRST) AS rank,
       municipality, building_type, energy, unit, total, buildings
FROM (SELECT * FROM municipal_totals
      ORDER BY total DESC, municipality ASC NULLS FIRST, building_type ASC NULLS FIRST,
               energy ASC NULLS FIRST, unit ASC NULLS FIRST
      LIMIT 10)
"""


def top_municipal_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest totals, queried in SQL through the totals view."""
    municipal_totals(spark, data_dir)
    return spark.sql(TOP_SEGMENTS_SQL)


def peer_intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _hourly_with_buildings(spark, data_dir, ["building_type", "area_m2"])
    return anomalies.peer_outliers(rows)


def approx_peer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _hourly_with_buildings(spark, data_dir, ["building_type", "area_m2"])
    return anomalies.approx_peer_median(rows)


def orphan_building_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return quality.orphan_keys(d.hourly(), d.inputs.buildings)


def raw_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: (read_table(spark, table_path(data_dir, name), schema), schema)
              for name, schema in RAW_TABLES.items()}
    return quality.table_shape(tables)


def non_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_numeric_tokens(open_dataset(spark, data_dir).inputs.readings_raw)


def audit_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of raw readings, written as a small table."""
    d = open_dataset(spark, data_dir)
    path = d.store.write(quality.audit_readings(d.parsed()), "audit", single_file=True)
    return spark.read.parquet(path)


def value_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    i = open_dataset(spark, data_dir).inputs
    return quality.cast_loss({"readings_raw.value_raw": i.readings_raw.select("value_raw"),
                              "weather_raw.temperature": i.weather_raw.select("temperature")})


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    i = d.inputs
    return (quality.range_violations(d.parsed(), F.col("value"), 0, 15000,
                                     "consumption", by="energy")
            .unionByName(quality.range_violations(i.weather_raw, parse_number("temperature"),
                                                  -40, 50, "temperature"))
            .unionByName(quality.range_violations(i.weather_raw, F.col("humidity"), 0, 100,
                                                  "humidity")))


def raw_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_stats(open_dataset(spark, data_dir).parsed(), F.col("value"))


def readings_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rows_per_key(open_dataset(spark, data_dir).inputs.readings_raw)


def most_measured_buildings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    d = open_dataset(spark, data_dir)
    counts = quality.rows_per_key(d.inputs.readings_raw)
    top = summaries.ranked(counts, [F.col("rows").desc(), F.col("building_id").asc()], k)
    return (with_buildings(top, d.inputs.buildings)
            .select("rank", "building_id", "rows", "name", "building_type", "municipality",
                    "area_m2", "rating"))


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    raw = d.inputs.readings_raw
    by_text = quality.duplicate_keys(raw, ["building_id", "ts_raw", "energy"]).select(
        F.lit("raw").alias("kind"), "building_id", "ts_raw",
        F.lit(None).cast("timestamp_ntz").alias("ts"), "energy", "rows")
    parsed = d.parsed().filter(F.col("ts").isNotNull())
    by_time = quality.duplicate_keys(parsed, ["building_id", "ts", "energy"]).select(
        F.lit("parsed").alias("kind"), "building_id", F.lit(None).cast("string").alias("ts_raw"),
        "ts", "energy", "rows")
    return by_text.unionByName(by_time)


def readings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(open_dataset(spark, data_dir).inputs.readings_raw)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(open_dataset(spark, data_dir).inputs.readings_raw,
                                  approximate=True)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return quality.late_arrivals(d.parsed())


# Weather ---------------------------------------------------------------------


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, repaired, gap-filled weather, written as Parquet with a profile of
    its columns before and after."""
    d = open_dataset(spark, data_dir)
    d.store.write(quality.column_profile(d.inputs.weather_raw), "weather_profile_before")
    d.store.write(quality.column_profile(d.weather()), "weather_profile_after")
    return d.weather()


def weather_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return weather.repair_report(d.inputs.weather_raw, d.layouts)


def weather_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return weather.resample_hourly(weather.repaired_observations(d.inputs.weather_raw, d.layouts))


def weather_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    raw = quality.column_profile(d.inputs.weather_raw).select(F.lit("raw").alias("stage"), "*")
    clean = quality.column_profile(d.weather()).select(F.lit("clean").alias("stage"), "*")
    return raw.unionByName(clean)


def describe_weather_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(open_dataset(spark, data_dir).weather(), weather.MEASURES)


def off_grid_weather_times(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    return weather.off_grid_times(d.inputs.weather_raw, d.layouts)


# Enriched table and checks -----------------------------------------------------


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table, written as Parquet and as header CSV, with reports of
    buildings missing from the register and of hours without weather."""
    d = open_dataset(spark, data_dir)
    d.store.write(d.enriched(), "enriched_csv", fmt="csv")
    d.store.write(orphan_building_ids(spark, data_dir), "orphan_building_ids")
    d.store.write(weather_coverage(spark, data_dir), "weather_coverage")
    return d.enriched()


def _e(spark, data_dir) -> DataFrame:
    return open_dataset(spark, data_dir).enriched()


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    d = open_dataset(spark, data_dir)
    flagged = d.enriched("has_weather")
    return flagged.agg(F.count("*").alias("rows"),
                       F.count_if(~F.col("has_weather")).alias("without_weather")).select(
        "rows", "without_weather",
        quality.percent_2(F.col("without_weather"), F.col("rows")).alias("percent"))


def enrichment_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the enriched table with missing values (the gate's report);
    :func:`gridlens.operators.quality.require_complete` raises on the same rows."""
    return quality.missing_report(_e(spark, data_dir))


# Summaries -----------------------------------------------------------------------


def segment_stats(spark, data_dir):
    return _publish(spark, data_dir, "segment_stats", summaries.segment_stats(_e(spark, data_dir)))


def building_totals(spark, data_dir):
    return _publish(spark, data_dir, "building_totals", summaries.building_totals(_e(spark, data_dir)))


def top_consumers(spark, data_dir):
    return summaries.top_consumers(summaries.building_totals(_e(spark, data_dir)))


def bottom_consumers(spark, data_dir):
    return summaries.bottom_consumers(summaries.building_totals(_e(spark, data_dir)))


def totals_by_rating(spark, data_dir):
    return _publish(spark, data_dir, "totals_by_rating", summaries.totals_by_rating(_e(spark, data_dir)))


def monthly_trend(spark, data_dir):
    return _publish(spark, data_dir, "monthly_trend", summaries.monthly_trend(_e(spark, data_dir)))


def seasonal_mean(spark, data_dir):
    return _publish(spark, data_dir, "seasonal_mean", summaries.seasonal_mean(_e(spark, data_dir)))


def rating_comparison(spark, data_dir):
    return _publish(spark, data_dir, "rating_comparison", summaries.rating_comparison(_e(spark, data_dir)))


def daily_totals_by_energy(spark, data_dir):
    return summaries.daily_totals_by_energy(_e(spark, data_dir))


def load_profile(spark, data_dir):
    return summaries.load_profile(_e(spark, data_dir))


def monthly_by_municipality(spark, data_dir):
    return summaries.monthly_by_municipality(_e(spark, data_dir))


def top_municipality_trends(spark, data_dir):
    return summaries.top_municipality_trends(summaries.monthly_by_municipality(_e(spark, data_dir)))


def daily_by_building(spark, data_dir):
    return summaries.daily_by_building(_e(spark, data_dir))


def energy_pivot_with_attributes(spark, data_dir):
    return summaries.energy_pivot_with_attributes(_e(spark, data_dir))


def hourly_feature_table(spark, data_dir):
    return summaries.hourly_feature_table(_e(spark, data_dir))


def cost_by_period(spark, data_dir, grain: str = "month"):
    return summaries.cost_by_period(_e(spark, data_dir), grain)


def portfolio_kpis(spark, data_dir):
    return summaries.portfolio_kpis(_e(spark, data_dir))


def intensity_by_rating(spark, data_dir):
    return summaries.intensity_by_rating(_e(spark, data_dir))


def intensity_ci_by_rating_type(spark, data_dir):
    return summaries.intensity_ci_by_rating_type(_e(spark, data_dir))


# Statistics ----------------------------------------------------------------------


def box_summary_by_type(spark, data_dir):
    return stats.box_summary(_e(spark, data_dir))


def gas_temperature_fit(spark, data_dir):
    gas = _e(spark, data_dir).filter(F.col("energy") == "gaz")
    return stats.linear_fit_curve(gas, "temperature", "consumption")


def area_daily_regression(spark, data_dir):
    return stats.regression_with_marginals(summaries.daily_by_building(_e(spark, data_dir)),
                                           "area_m2", "daily_total")


def electricity_density_by_type(spark, data_dir):
    # Only electricity values enter the density: pivot the electricity rows alone.
    e = _e(spark, data_dir).filter(F.col("energy") == "electricite")
    pivot = summaries.energy_pivot_with_attributes(e, energies=("electricite",))
    return stats.kernel_density(pivot, "electricite", "building_type")


def energy_pair_distribution(spark, data_dir):
    pivot = summaries.energy_pivot_with_attributes(_e(spark, data_dir))
    return stats.pair_distribution(pivot, ["electricite", "gaz", "eau"], "season")


def correlation_matrix(spark, data_dir):
    return _publish(spark, data_dir, "correlation_matrix", stats.correlation_matrix(summaries.hourly_feature_table(_e(spark, data_dir))))


def strong_correlations(spark, data_dir):
    return stats.strong_correlations(
        stats.correlation_matrix(summaries.hourly_feature_table(_e(spark, data_dir))))


def weather_energy_correlations(spark, data_dir):
    features = summaries.hourly_feature_table(_e(spark, data_dir))
    return stats.pair_correlations(features, {"gaz_temperature": ("gaz", "temperature"),
                                              "electricite_solar": ("electricite", "solar")})


# Anomalies -------------------------------------------------------------------------


def building_zscores(spark, data_dir):
    return anomalies.zscores(_e(spark, data_dir))


def zscore_spikes(spark, data_dir):
    return anomalies.spikes(_e(spark, data_dir))


def under_consumption(spark, data_dir):
    return anomalies.under_consumption(_e(spark, data_dir))


def rating_gap_readings(spark, data_dir):
    return anomalies.rating_gap_readings(_e(spark, data_dir))


def rating_mismatches(spark, data_dir):
    return anomalies.rating_mismatches(_e(spark, data_dir))


def audit_scorecard(spark, data_dir):
    return anomalies.audit_scorecard(_e(spark, data_dir))


def audit_shortlist(spark, data_dir):
    return _publish(spark, data_dir, "audit_shortlist", anomalies.audit_shortlist(anomalies.audit_scorecard(_e(spark, data_dir))))


def anomaly_log(spark, data_dir):
    return _publish(spark, data_dir, "anomaly_log", anomalies.anomaly_log(_e(spark, data_dir)))


def annual_intensity(spark, data_dir):
    sites = open_dataset(spark, data_dir).inputs.buildings.select("building_id", "rating", "area_m2").distinct()
    return anomalies.annual_intensity(with_buildings(_priced_hourly(spark, data_dir), sites))


def annual_rating_gaps(spark, data_dir):
    return anomalies.annual_rating_gaps(annual_intensity(spark, data_dir))


# Load curves -------------------------------------------------------------------------


def closure_periods(spark, data_dir):
    """Periods in which a meter stayed far below its usual level for the weekday and hour."""
    return load.closure_periods(open_dataset(spark, data_dir).hourly())


def complete_load_curve(spark, data_dir):
    """Hourly curve of every meter without gaps, written as a table."""
    d = open_dataset(spark, data_dir)
    return spark.read.parquet(d.store.write(load.complete_curve(d.hourly()), "load_curve"))


def level_shifts(spark, data_dir):
    """The day on which each meter's consumption changed most for good, seasons cancelled out."""
    d = open_dataset(spark, data_dir)
    return load.level_shifts(d.hourly(), d.inputs.buildings)


def load_shape_segments(spark, data_dir):
    """Buildings in five segments by the shape of their electricity week; the typical week
    of each segment is written beside."""
    d = open_dataset(spark, data_dir)
    electricity = d.hourly().filter("energy = 'electricite' and unit = 'kWh'")
    known = electricity.join(bounded_broadcast(d.inputs.buildings.select("building_id")), "building_id", "left_semi")
    segments, weeks = load.shape_segments(load.weekly_profiles(known))
    d.store.write(weeks, "segment_weeks", single_file=True)
    return segments


# Fair comparisons ----------------------------------------------------------------------


def weather_adjusted_gas(spark, data_dir):
    """Gas used per building in 2024 beside what its 2023 behaviour predicts for the weather of 2024."""
    d = open_dataset(spark, data_dir)
    gas = d.hourly().filter("energy = 'gaz' and unit = 'kWh'")
    return comparisons.weather_adjusted(gas, d.inputs.buildings, d.weather())


def municipal_benchmark(spark, data_dir):
    """Consumption of each municipality beside what its mix of building types and areas explains."""
    d = open_dataset(spark, data_dir)
    return comparisons.municipal_benchmark(d.hourly(), d.inputs.buildings)


def closed_hours_use(spark, data_dir):
    """What each building uses and pays while it is closed."""
    d = open_dataset(spark, data_dir)
    return comparisons.closed_hours_use(d.hourly(), d.inputs.buildings, d.inputs.tariffs)


def cost_change_drivers(spark, data_dir):
    """Why each building's monthly bill changed from 2023 to 2024: metered hours, use or prices."""
    d = open_dataset(spark, data_dir)
    return comparisons.cost_change_drivers(d.hourly(), d.inputs.tariffs)


# Restated figures ----------------------------------------------------------------------


def monthly_restatement(spark, data_dir):
    """Monthly consumption as known when each month's books closed, and as known now."""
    return restatement.monthly_restatement(open_dataset(spark, data_dir).valid_readings())


def redated_hourly_readings(spark, data_dir):
    """The hourly table with swapped days and months put right by time of arrival, written
    partitioned by date and energy."""
    d = open_dataset(spark, data_dir)
    parsed = cleaning.redate_readings(d.inputs.readings_raw, d.layouts)
    hourly = cleaning.hourly_mean(cleaning.clean_readings(parsed, d.layouts))
    path = d.store.write(hourly, "redated_hourly", partition_by=("date", "energy"), files_per_partition=d.files_per_folder())
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)


def hourly_value_history(spark, data_dir):
    """Every value that each metered hour has had and when it was known, written as a table."""
    d = open_dataset(spark, data_dir)
    return spark.read.parquet(d.store.write(restatement.value_history(d.valid_readings()), "value_history"))


# Dashboard ----------------------------------------------------------------------------


def recent_daily_totals(spark, data_dir):
    return dashboard.recent_daily_totals(_e(spark, data_dir))


def top_intensity_buildings(spark, data_dir):
    return dashboard.top_intensity_buildings(_e(spark, data_dir))


def trailing_cost_share(spark, data_dir):
    return dashboard.trailing_cost_share(_e(spark, data_dir))


def municipal_cost_matrix(spark, data_dir):
    return dashboard.municipal_cost_matrix(_e(spark, data_dir))


def building_savings(spark, data_dir):
    return dashboard.building_savings(_e(spark, data_dir))


def savings_by_rating(spark, data_dir):
    return dashboard.savings_by_rating(dashboard.building_savings(_e(spark, data_dir)))


# Forecast ----------------------------------------------------------------------------


def consumption_forecast(spark, data_dir):
    """Daily consumption forecast for the second half of 2024 from earlier data and weather."""
    from gridlens.operators.forecast import forecast_daily

    d = open_dataset(spark, data_dir)
    return forecast_daily(_priced_hourly(spark, data_dir), d.inputs.buildings, d.weather())


# Orchestration -------------------------------------------------------------------------


def executive_dashboard(spark, data_dir):
    """Write the six dashboard panel tables from the enriched table; report their sizes."""
    from gridlens.plans.refresh import build_panels, outputs_report

    d = open_dataset(spark, data_dir)
    paths = build_panels(d.store, d.enriched())
    return outputs_report(spark, {n: ("parquet", p) for n, p in paths.items()})


def end_to_end_refresh(spark, data_dir):
    """Run every job from raw tables to dashboard outputs into a resumable run folder."""
    from gridlens.plans.refresh import refresh

    return refresh(spark, data_dir)


def forecast_accuracy(spark, data_dir):
    """Held-out accuracy of the daily forecast: rows, its mean absolute error and
    that of the weekday-mean baseline on the same days."""
    from gridlens.operators.forecast import forecast_daily, forecast_error

    d = open_dataset(spark, data_dir)
    hourly = _priced_hourly(spark, data_dir)
    return forecast_error(hourly, forecast_daily(hourly, d.inputs.buildings, d.weather()))


def hourly_completeness(spark, data_dir):
    """Share of hours present per building and energy within the days they report."""
    return quality.hourly_completeness(open_dataset(spark, data_dir).hourly())


def weather_gap_hours(spark, data_dir):
    """Hours missing per municipality between its first and last weather observation."""
    d = open_dataset(spark, data_dir)
    hourly = weather.resample_hourly(weather.repaired_observations(d.inputs.weather_raw, d.layouts))
    return weather.gap_hours(hourly)


def correction_report(spark, data_dir):
    """Re-sent readings per building and energy and how much the corrections moved values."""
    return quality.corrections(open_dataset(spark, data_dir).parsed())
