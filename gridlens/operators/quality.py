"""Profiling and data-quality reports. Each is one or a few aggregations that
produce a small table; nothing is collected to the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridlens.functions.parsing import is_plain_numeric, parse_number
from gridlens.functions.rounding import round_ratio, to_scaled


def percent_2(part, whole):
    """100 * part / whole, rounded half up to 2 decimals (exact); NULL for a 0 whole."""
    return to_scaled(round_ratio(part * F.lit(10000), whole), 2)


def table_shape(tables: dict[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """Rows (repeats included) and declared column count of each table."""
    parts = [df.agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(schema.fields)).alias("columns"))
             for name, (df, schema) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def non_numeric_tokens(raw: DataFrame, col: str = "value_raw") -> DataFrame:
    """Distinct non-NULL texts that are not plain numbers, with their counts."""
    return (raw.filter(F.col(col).isNotNull() & ~is_plain_numeric(col))
            .groupBy(col).agg(F.count("*").alias("rows")))


def audit_readings(raw: DataFrame) -> DataFrame:
    """Share of non-numeric, decimal-comma, negative, oversized and repeated raw rows.

    Checks overlap. ``duplicate`` is rows minus distinct (building_id, ts_raw,
    energy) triples, compared as unparsed text.
    """
    v = F.col("value_raw")
    num = F.col("value") if "value" in raw.columns else parse_number(v)
    counts = raw.agg(
        F.count("*").alias("total"),
        F.count_if(v.isNotNull() & ~is_plain_numeric(v)).alias("non_numeric"),
        F.count_if(v.contains(",")).alias("decimal_comma"),
        F.count_if(num < 0).alias("negative"),
        F.count_if(num > 15000).alias("above_15000"))
    distinct_keys = (raw.select("building_id", "ts_raw", "energy").distinct()
                     .agg(F.count("*").alias("_keys")))
    row = counts.crossJoin(distinct_keys).select(
        "*", (F.col("total") - F.col("_keys")).alias("duplicate"))
    checks = ["total", "non_numeric", "decimal_comma", "negative", "above_15000", "duplicate"]
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    long = row.selectExpr(f"stack({len(checks)}, {pairs}) as (check, rows)", "total")
    return long.select("check", "rows", percent_2(F.col("rows"), F.col("total")).alias("percent"))


def cast_loss(columns: dict[str, DataFrame]) -> DataFrame:
    """NULLs before and after numeric conversion, per ``table.column`` name."""
    parts = []
    for name, df in columns.items():
        col = name.split(".")[-1]
        parts.append(df.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(col).isNull()).alias("null_before"),
            F.count_if(parse_number(col).isNull()).alias("null_after"))
            .select(F.lit(name).alias("column_name"), "rows", "null_before", "null_after",
                    (F.col("null_after") - F.col("null_before")).alias("lost")))
    return reduce(DataFrame.unionByName, parts)


def range_violations(df: DataFrame, value, lo, hi, measure: str, by: str | None = None) -> DataFrame:
    """Non-NULL values strictly below ``lo`` and strictly above ``hi``, per group."""
    grp = F.col(by).cast("string") if by else F.lit("all")
    return (df.select(grp.alias("grp"), value.alias("_v"))
            .groupBy("grp")
            .agg(F.count_if(F.col("_v") < lo).alias("below"),
                 F.count_if(F.col("_v") > hi).alias("above"))
            .select(F.lit(measure).alias("measure"), "grp", "below", "above"))


def value_stats(df: DataFrame, value, by: str = "energy") -> DataFrame:
    """Count, mean, sample std, min, max and exact median of non-NULL values per group,
    each rounded half up to 2 decimals (mean exactly)."""
    from gridlens.operators.cleaning import exact_mean

    from gridlens.operators.stats import exact_percentiles

    v = df.select(by, value.alias("value")).filter(F.col("value").isNotNull())
    moments = v.groupBy(by).agg(
        F.count("*").alias("count"),
        # Exact sums hold values up to 1e13; a group with a larger one gets the plain mean.
        F.when(F.max(F.abs("value")) >= 1e13, F.round(F.avg("value"), 2))
        .otherwise(exact_mean(F.when(F.abs("value") < 1e13, F.col("value")))).alias("mean"),
        F.round(F.stddev_samp("value"), 2).alias("std"),
        F.round(F.min("value"), 2).alias("min"),
        F.round(F.max("value"), 2).alias("max"))
    med = exact_percentiles(v, by, "value", [0.5]).select(
        by, F.round(F.col("_q")[0], 2).alias("median"))
    return moments.join(med, by).select(by, "count", "mean", "std", "min", "max", "median")


def rows_per_key(df: DataFrame, key: str = "building_id") -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("rows"))


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys occurring in more than one row, with their number of occurrences."""
    return (df.groupBy(*keys).agg(F.count("*").alias("rows"))
            .filter(F.col("rows") > 1))


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: type, missing (NULL or empty string), completeness and distinct values.

    Each column is read alone and its values are counted, which gives exact figures without
    a row that holds or repeats the others. With ``approximate`` the distinct counts come
    from HyperLogLog++ (relative standard deviation ``rsd``), in one small sketch per column.
    """
    parts = []
    for f in df.schema.fields:
        value = df.select(F.col(f.name).alias("_v"))
        rows = value.withColumn("_c", F.lit(1)) if approximate else value.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
        v = F.col("_v")
        missing = v.isNull() | (v == "") if isinstance(f.dataType, StringType) else v.isNull()
        distinct = F.approx_count_distinct(v.cast("string"), rsd) if approximate else F.count(v)
        parts.append(rows.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_rows"),
                              F.coalesce(F.sum(F.when(missing, F.col("_c"))), F.lit(0)).alias("missing"),
                              distinct.alias("distinct_values"))
                     .select(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "missing",
                             percent_2(F.col("_rows") - F.col("missing"), F.col("_rows")).alias("completeness"),
                             "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def describe_numeric(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column."""
    from gridlens.operators.stats import exact_percentiles

    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])))
    moments = values.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_percentiles(values, "measure", "value", [0.25, 0.5, 0.75])
    return (moments.join(q.drop("n"), "measure", "left")
            .select("measure", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max"))


def late_arrivals(parsed: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per building and energy: parsed rows, rows received more than a day after
    their reading time, the largest delay and rows received before it.

    The wall-clock reading time is read as UTC to compare with ``received_at``.
    """
    # Under the UTC session (see prepare_session) this cast reads ts as UTC.
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts").cast("timestamp"))
    rows = parsed.filter(F.col("ts").isNotNull()).select("building_id", "energy",
                                                          delay.alias("_us"))
    return (rows.groupBy("building_id", "energy").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_us") > late_after_s * 1_000_000).alias("late_rows"),
        F.floor(F.max("_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        F.count_if(F.col("_us") < 0).alias("negative_delay_rows")))


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str = "building_id",
                count_name: str = "hourly_rows") -> DataFrame:
    """Keys of ``fact`` with no row in ``dim``, with their number of fact rows."""
    # Counting first leaves one row per key for the join, also for a key with very many rows.
    return (fact.groupBy(key).agg(F.count("*").alias(count_name))
            .join(dim.select(key), key, "left_anti"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value (NULL, or empty for strings)."""
    counts = df.agg(F.count("*").alias("_rows"), *[
        F.count_if(F.col(f.name).isNull() | (F.col(f.name) == "" if f.dataType.simpleString() == "string" else F.lit(False)))
        .alias(f.name) for f in df.schema.fields])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns])
    return (counts.select("_rows", F.inline(columns)).filter(F.col("missing") > 0)
            .select("column_name", "missing", percent_2(F.col("missing"), F.col("_rows")).alias("percent")))


class IncompleteDataError(RuntimeError):
    """Raised by :func:`require_complete` when a column has missing values."""


def require_complete(df: DataFrame) -> DataFrame:
    """Gate: report missing values and raise when any column has one."""
    report = missing_report(df)
    found = report.collect()
    if found:
        detail = ", ".join(f"{r.column_name}={r.missing}" for r in found)
        raise IncompleteDataError(f"missing values in {len(found)} columns: {detail}")
    return report


def hourly_completeness(hourly: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per building and energy: days with readings, hourly rows present and their
    share of the hours of those days (100 when every hour of a covered day is there)."""
    g = hourly.groupBy("building_id", "energy").agg(
        F.countDistinct("date").alias("days"), F.count("*").alias("hours"))
    return g.select("building_id", "energy", "days", "hours",
                    percent_2(F.col("hours"), F.col("days") * F.lit(hours_per_day))
                    .alias("completeness"))


def corrections(parsed: DataFrame) -> DataFrame:
    """Per building and energy: distinct reading keys (building, time as sent, energy)
    among valid readings, keys re-sent with a different value, and the mean absolute change
    from the first received value to the last (ties on receipt time: smallest value)."""
    valid = parsed.filter(F.col("reason").isNull())
    received = F.unix_micros(F.col("received_at"))
    keys = valid.groupBy("building_id", "energy", "ts_raw").agg(
        F.count_distinct("value").alias("_values"),
        F.min_by("value", F.struct(received, F.col("value"))).alias("_first"),
        F.min_by("value", F.struct(-received, F.col("value"))).alias("_last"))
    changed = F.col("_values") > 1
    return keys.groupBy("building_id", "energy").agg(
        F.count("*").alias("keys"),
        F.count_if(changed).alias("corrected_keys"),
        F.avg(F.when(changed, F.abs(F.col("_last") - F.col("_first")))).alias("mean_abs_change"))
