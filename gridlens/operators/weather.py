"""Weather repair: parse, null or clip impossible values, bring to hourly rows,
fill gaps per municipality, add calendar columns.

After hourly resampling a municipality has at most one row per hour of the
covered span, so the per-municipality windows used for gap filling are bounded
by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import season, weekday
from gridlens.functions.parsing import DAY_FIRST_LAYOUTS, parse_number, parse_timestamp

MEASURES = ("temperature", "humidity", "solar", "wind", "rain")
INTERPOLATED = ("temperature", "humidity", "solar", "wind")
TEMPERATURE_RANGE = (-40.0, 50.0)
HUMIDITY_RANGE = (0.0, 100.0)


def clip(c, lo=None, hi=None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    if lo is not None:
        out = F.when(col < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(col > hi, F.lit(hi)).otherwise(out)
    return out


def null_outside(c, lo, hi) -> Column:
    """Keep the value inside [lo, hi], NULL outside."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.between(lo, hi), col)


def parse_weather(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Parsed and repaired observations, NULL times included, repeats kept.

    Adds ``ts``, ``temperature_value`` (number before the range check) and the
    repaired measures.
    """
    t = parse_number("temperature")
    return raw.select(
        "municipality", "ts_raw",
        parse_timestamp("ts_raw", layouts).alias("ts"),
        F.col("temperature").alias("temperature_text"),
        t.alias("temperature_value"),
        null_outside(t, *TEMPERATURE_RANGE).alias("temperature"),
        F.col("humidity").alias("humidity_raw"),
        clip("humidity", *HUMIDITY_RANGE).alias("humidity"),
        F.col("solar").alias("solar_raw"),
        clip("solar", lo=0.0).alias("solar"),
        "wind", "rain")


def repaired_observations(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Observations with a time, repaired, exact repeats once."""
    p = parse_weather(raw, layouts).filter(F.col("ts").isNotNull())
    return p.select("municipality", "ts", *MEASURES).distinct()


def hour_of(ts: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def _exact(c: str):
    # Measures are short decimals; summing them as decimals makes the hourly
    # values independent of the order in which partitions are combined.
    return F.col(c).cast("decimal(24,10)")


def resample_hourly(obs: DataFrame) -> DataFrame:
    """One row per municipality and hour: mean of the four measures, sum of rain,
    each over non-NULL values (NULL if none), and the number of observations."""
    return (obs.groupBy("municipality", hour_of("ts").alias("ts_h"))
            .agg(*[F.avg(_exact(m)).cast("double").alias(m) for m in INTERPOLATED],
                 F.sum(_exact("rain")).cast("double").alias("rain"),
                 F.count("*").alias("observations")))


def interpolate(df: DataFrame, cols, by="municipality", order_by="ts_h", carried=()) -> DataFrame:
    """Linear fill by row position within each group; edges take the nearest value.
    ``carried`` columns take the previous value instead, else the next; filling all in one
    step sorts each group once per direction.

    For row i with NULL v, between the nearest non-NULL rows i0 before and i1
    after: v0 + (v1 - v0) * (i - i0) / (i1 - i0). A group without values stays
    NULL. Uses running ``last(ignorenulls)`` windows in both directions, which
    Spark evaluates incrementally (no frame ending at unbounded following).
    """
    pos = "_pos"
    df = df.select("*", F.row_number().over(Window.partitionBy(by).orderBy(order_by)).alias(pos))
    fwd = Window.partitionBy(by).orderBy(F.col(order_by).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(by).orderBy(F.col(order_by).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = []
    for c in df.columns:
        if c in carried:
            out.append(F.coalesce(c, *[F.last(c, ignorenulls=True).over(w) for w in (fwd, bwd)]).alias(c))
            continue
        if c not in cols:
            out.append(F.col(c))
            continue
        v, i = F.col(c), F.col(pos)
        i0 = F.last(F.when(v.isNotNull(), i), ignorenulls=True).over(fwd)
        v0 = F.last(v, ignorenulls=True).over(fwd)
        i1 = F.last(F.when(v.isNotNull(), i), ignorenulls=True).over(bwd)
        v1 = F.last(v, ignorenulls=True).over(bwd)
        between = v0 + (v1 - v0) * (i - i0) / (i1 - i0)
        out.append(F.coalesce(v, F.when(i0.isNotNull() & i1.isNotNull(), between), v0, v1).alias(c))
    return df.select(*out).drop(pos)


def fill_forward(df: DataFrame, cols, by="municipality", order_by="ts_h",
                 backfill: bool = True) -> DataFrame:
    """NULL takes the previous non-NULL value, else (with ``backfill``) the next."""
    fwd = Window.partitionBy(by).orderBy(F.col(order_by).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(by).orderBy(F.col(order_by).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = []
    for c in df.columns:
        if c in cols:
            parts = [F.col(c), F.last(c, ignorenulls=True).over(fwd)]
            if backfill:
                parts.append(F.last(c, ignorenulls=True).over(bwd))
            out.append(F.coalesce(*parts).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def add_weather_calendar(df: DataFrame, ts: str = "ts_h") -> DataFrame:
    t = F.col(ts)
    return df.select("*", F.to_date(t).alias("day"), F.month(t).alias("month"),
                     season(t).alias("season"), weekday(t).alias("weekday"))


def clean_weather(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Hourly, repaired and gap-filled weather per municipality with calendar columns."""
    hourly = resample_hourly(repaired_observations(raw, layouts)).drop("observations")
    filled = interpolate(hourly, INTERPOLATED, carried=["rain"])
    return add_weather_calendar(filled).select(
        "municipality", "ts_h", *MEASURES, "day", "month", "season", "weekday")


def off_grid_times(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Per municipality: observations not on the full hour, and all observations with a time."""
    p = parse_weather(raw, layouts).filter(F.col("ts").isNotNull())
    off = (F.minute("ts") != 0) | (F.second("ts") != 0)
    return (p.groupBy("municipality")
            .agg(F.count_if(off).alias("off_grid"), F.count("*").alias("total"))
            .filter(F.col("off_grid") > 0))


def repair_report(raw: DataFrame, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """What weather cleaning changed, as (metric, rows)."""
    p = parse_weather(raw, layouts)
    timed = p.filter(F.col("ts").isNotNull())
    counts = p.agg(
        F.count("*").alias("input"),
        F.count_if(F.col("ts").isNull()).alias("bad_timestamp"),
        F.count_if(F.col("ts").isNotNull() & F.col("temperature_text").isNotNull()
                   & F.col("temperature_value").isNull()).alias("temperature_unparsed"),
        F.count_if(F.col("ts").isNotNull() & F.col("temperature_value").isNotNull()
                   & ~F.col("temperature_value").between(*TEMPERATURE_RANGE))
        .alias("temperature_out_of_range"),
        F.count_if(F.col("ts").isNotNull()
                   & ((F.col("humidity_raw") < HUMIDITY_RANGE[0])
                      | (F.col("humidity_raw") > HUMIDITY_RANGE[1]))).alias("humidity_clipped"),
        F.count_if(F.col("ts").isNotNull() & (F.col("solar_raw") < 0)).alias("solar_floored"))
    distinct_rows = (timed.select("municipality", "ts", *MEASURES).distinct()
                     .agg(F.count("*").alias("_distinct")))
    timed_rows = timed.agg(F.count("*").alias("_timed"))
    hourly = resample_hourly(repaired_observations(raw, layouts)).drop("observations")
    filled = interpolate(hourly, INTERPOLATED, carried=["rain"])
    before = hourly.agg(F.count("*").alias("hours"),
                        *[F.count_if(F.col(m).isNull()).alias(f"null_before_fill_{m}")
                          for m in MEASURES])
    after = filled.agg(*[F.count_if(F.col(m).isNull()).alias(f"null_after_fill_{m}")
                         for m in MEASURES])
    row = (counts.crossJoin(timed_rows).crossJoin(distinct_rows)
           .crossJoin(before).crossJoin(after)
           .select("*", (F.col("_timed") - F.col("_distinct")).alias("repeated_rows")))
    metrics = ["input", "bad_timestamp", "temperature_unparsed", "temperature_out_of_range",
               "humidity_clipped", "solar_floored", "repeated_rows", "hours"]
    for m in MEASURES:
        metrics += [f"null_before_fill_{m}", f"null_after_fill_{m}"]
    pairs = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in metrics)
    return row.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, rows)")


def gap_hours(hourly: DataFrame) -> DataFrame:
    """Per municipality: first and last observed hour, hours with observations,
    and the hours missing in between (what gap filling has to bridge)."""
    g = hourly.groupBy("municipality").agg(
        F.min("ts_h").alias("first_hour"), F.max("ts_h").alias("last_hour"),
        F.count("*").alias("hours_present"))
    span = (F.unix_micros(F.col("last_hour").cast("timestamp"))
            - F.unix_micros(F.col("first_hour").cast("timestamp"))) / F.lit(3_600_000_000) + 1
    return g.select("municipality", "first_hour", "last_hour", "hours_present",
                    (span.cast("long") - F.col("hours_present")).alias("hours_missing"))
