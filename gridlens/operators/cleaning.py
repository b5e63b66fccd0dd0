"""Cleaning of raw meter readings.

Rules, in order: a time that parses, a value that parses, value >= 0, value at
most 10000, then one reading per (building_id, ts, energy) keeping the smallest
value. Clean readings are hash-partitioned once on (building_id, energy, date,
hour): the deduplication and the hourly mean both run inside that partitioning,
so the whole cleaning job costs a single shuffle, and a building that reports
many times an hour is spread over its hours rather than held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.parsing import DAY_FIRST_LAYOUTS, parse_number, parse_timestamp, parse_timestamp_by_arrival
from gridlens.functions.rounding import cents, round_ratio, to_scaled

RAW_COLUMNS = ("building_id", "ts_raw", "energy", "value_raw", "unit", "received_at")
READING_KEY = ("building_id", "ts", "energy")
CLUSTER_KEYS = ("building_id", "energy", "date", "hour")
REJECT_REASONS = ("bad_timestamp", "non_numeric", "negative", "above_10000")
MAX_VALUE = 10000.0
# Clean values are summed as whole units of 1e-4, which is exact for the
# two-decimal readings and leaves room for finer ones.
VALUE_SCALE = 4


def parse_readings(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Raw columns plus parsed ``ts`` (timestamp_ntz) and ``value`` (double).

    Also carries ``_task`` (the task's partition id). A projection holding a
    non-deterministic column is a point filters are not pushed below, so
    filters on ``ts`` and ``value`` read the parsed columns instead of
    re-parsing every text inside the filter; use :func:`keep` to filter.
    """
    return raw.select("*", parse_timestamp("ts_raw", layouts).alias("ts"),
                      parse_number("value_raw").alias("value"),
                      F.spark_partition_id().alias("_task"))


def redate_readings(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Parsed readings whose day and month, where the text leaves both orders open, follow
    from the time of arrival."""
    return raw.select("*", parse_timestamp_by_arrival("ts_raw", "received_at", layouts).alias("ts"),
                      parse_number("value_raw").alias("value"), F.spark_partition_id().alias("_task"))


def keep(parsed: DataFrame, condition) -> DataFrame:
    """Filter parsed rows without re-parsing; drops ``_task`` when present."""
    if "_task" in parsed.columns:
        return parsed.filter(condition & (F.col("_task") >= 0)).drop("_task")
    return parsed.filter(condition)


def ensure_parsed(df: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Raw readings are parsed; an already parsed table (with ``ts`` and
    ``value``, e.g. a stored stage table) is used as it is."""
    if "ts" in df.columns and "value" in df.columns:
        return df
    return parse_readings(df, layouts)


def parsed_with_reason(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS,
                       max_value: float = MAX_VALUE) -> DataFrame:
    """Raw columns, parsed ``ts`` and ``value`` and the first failed row rule
    (``reason``, NULL for a valid row): the parsed stage table."""
    p = parse_readings(raw, layouts)
    return keep(p.select("*", reject_reason(max_value).alias("reason")), F.lit(True))


def reject_reason(max_value: float = MAX_VALUE):
    """First rule a parsed reading fails, or NULL when it passes the four row rules."""
    ts, v = F.col("ts"), F.col("value")
    return (F.when(ts.isNull(), "bad_timestamp")
            .when(v.isNull(), "non_numeric")
            .when(v < 0, "negative")
            .when(v > max_value, "above_10000"))


def valid_readings(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS,
                   max_value: float = MAX_VALUE) -> DataFrame:
    """Parsed readings passing the row rules, with ``date`` and ``hour``, clustered
    by (building_id, energy, date, hour)."""
    parsed = ensure_parsed(raw, layouts)
    ok = keep(parsed, F.col("ts").isNotNull() & F.col("value").between(0, max_value))
    ok = ok.select("*", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
    return ok.repartition(*CLUSTER_KEYS)


def clean_readings(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS,
                   max_value: float = MAX_VALUE) -> DataFrame:
    """One row per (building_id, ts, energy) with the smallest valid value.

    Columns: building_id, energy, unit, ts, date, hour, value.
    """
    ok = valid_readings(raw, layouts, max_value)
    # unit is determined by energy, so grouping by it changes nothing and keeps
    # every aggregation buffer fixed-width (a hash aggregate, no sort).
    kept = ok.groupBy(*CLUSTER_KEYS, "unit", "ts").agg(F.min("value").alias("value"))
    return kept.select("building_id", "energy", "unit", "ts", "date", "hour", "value")


def exact_mean(value: str = "value", decimals: int = 2, mode: str = "half_up"):
    """Aggregate expression: mean of a column, exactly rounded to ``decimals``."""
    units = F.sum(cents(value, VALUE_SCALE))
    n = F.count(value)
    rounded = round_ratio(units, n * F.lit(10 ** (VALUE_SCALE - decimals)), mode)
    return to_scaled(rounded, decimals)


def hourly_mean(readings: DataFrame) -> DataFrame:
    """Mean consumption per building, energy, unit, date and hour (half up, 2 decimals)."""
    return (readings.groupBy("building_id", "energy", "unit", "date", "hour")
            .agg(exact_mean("value").alias("consumption")))


def daily_mean(readings: DataFrame) -> DataFrame:
    """Mean (not total) of clean readings per building, date, energy and unit."""
    return (readings.groupBy("building_id", "date", "energy", "unit")
            .agg(exact_mean("value").alias("consumption")))


def monthly_stats(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Monthly mean, min, max (half up, 2 decimals) and count per building, energy and unit,
    with the building's municipality (NULL for unknown ids)."""
    from gridlens.operators.joins import with_buildings

    stats = (readings
             .groupBy("building_id", "energy", "unit",
                      F.year("ts").alias("year"), F.month("ts").alias("month"))
             .agg(exact_mean("value").alias("mean"),
                  F.round(F.min("value"), 2).alias("min"),
                  F.round(F.max("value"), 2).alias("max"),
                  F.count("*").alias("readings")))
    return with_buildings(stats, buildings, cols=["municipality"])


def cleaning_funnel(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS,
                    max_value: float = MAX_VALUE) -> DataFrame:
    """Rows removed at each rule (first failing rule only), rows kept and hourly rows.

    ``input = removed + kept`` and ``hourly <= kept``.
    """
    parsed = ensure_parsed(raw, layouts).select(reject_reason(max_value).alias("reason"))
    first = parsed.agg(F.count("*").alias("input"),
                       *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS])
    clean = clean_readings(raw, layouts, max_value)
    kept = clean.agg(F.count("*").alias("kept"))
    hourly = hourly_mean(clean).agg(F.count("*").alias("hourly"))
    row = first.crossJoin(kept).crossJoin(hourly)
    row = row.select(
        "*",
        (F.col("input") - sum(F.col(r) for r in REJECT_REASONS) - F.col("kept")).alias("duplicate"))
    row = row.select("*", (F.col("input") - F.col("kept")).alias("removed"))
    stages = ["input", *REJECT_REASONS, "duplicate", "removed", "kept", "hourly"]
    pairs = ", ".join(f"'{s}', `{s}`" for s in stages)
    return row.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, rows)")


def quarantine(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS,
               max_value: float = MAX_VALUE) -> DataFrame:
    """Every rejected raw row, unchanged, with the first rule it failed.

    Within a (building_id, ts, energy) group of valid rows, one row with the
    smallest value is kept and the others are quarantined as ``duplicate``.
    """
    parsed = ensure_parsed(raw, layouts)
    task = ["_task"] if "_task" in parsed.columns else []
    failed = keep(parsed.select(*RAW_COLUMNS, *task, reject_reason(max_value).alias("reason")),
                  F.col("reason").isNotNull())
    ok = valid_readings(raw, layouts, max_value)
    order = Window.partitionBy(*CLUSTER_KEYS, "unit", "ts").orderBy(
        "value", "value_raw", "ts_raw", "received_at")
    dupes = (ok.select("*", F.row_number().over(order).alias("_n"))
             .filter(F.col("_n") > 1)
             .select(*RAW_COLUMNS, F.lit("duplicate").alias("reason")))
    return failed.unionByName(dupes)


def post_clean_checks(clean: DataFrame, max_value: float = MAX_VALUE) -> DataFrame:
    """Rule violations left in clean readings; all zero when cleaning is right.

    Date and hour follow from ``ts``. With them in the key, readings stay in the tasks that
    :func:`clean_readings` dealt them to, and one pass finds violations and repeats alike.
    """
    violations = {
        "null_ts": F.col("ts").isNull(), "null_value": F.col("value").isNull(),
        "negative_value": F.col("value") < 0, "above_10000": F.col("value") > max_value}
    key = dict.fromkeys([*READING_KEY, *(c for c in CLUSTER_KEYS if c in clean.columns)])
    per_key = clean.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(v).alias(c) for c, v in violations.items()])
    row = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in violations],
                      F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    rules = ["null_ts", "null_value", "negative_value", "above_10000", "duplicate_keys"]
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return row.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")
