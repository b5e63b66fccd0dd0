"""Joins of the fact tables to their dimensions.

Dimensions are broadcast only after their size has been checked against a
bound; above it the join falls back to a shuffle join that scales with the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import work_dir

# Size below which a table is broadcast to every task.
BROADCAST_BYTES = 128 << 20
WEATHER_COLUMNS = ("municipality", "ts_h", "temperature", "humidity", "solar", "wind", "rain")


def bounded_broadcast(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table``, marked for broadcast when its rows take at most ``max_bytes``.

    Measured is their length as JSON, which also covers long names and nested
    columns. Tables with very many rows are told apart by their count alone.
    """
    if table.count() > max_bytes // 16:
        return table
    row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    size = table.select(F.length(row).alias("size")).agg(F.sum("size")).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def written(table: DataFrame) -> DataFrame:
    """``table``, computed once into a new folder under the shared work folder and read back."""
    path = f"{work_dir(table.sparkSession)}/gridlens/aggregates/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def materialised_aggregate(agg: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A per-group aggregate, computed once and broadcast when it is small enough.

    The size check reads only the written table. Above the bound it is returned as
    is, for a shuffle join with adaptive skew splitting.
    """
    return bounded_broadcast(written(agg), max_bytes)


def join_aggregate(df: DataFrame, agg: DataFrame, on, how: str = "left",
                   max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join rows to a per-group aggregate computed from data, broadcasting the
    aggregate after its size is checked (see :func:`materialised_aggregate`).

    A shuffle join on a handful of group keys (five building types, one hot
    building) would send a large share of the rows to one task; the broadcast
    leaves the large side where it is.
    """
    return df.join(materialised_aggregate(agg, max_bytes), on, how)


def with_buildings(df: DataFrame, buildings: DataFrame, cols=None,
                   max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Left join on ``building_id``; ids absent from ``buildings`` keep NULL attributes.

    One building can hold a large share of all readings, so a shuffle join on
    the id would put that share in one task: the dimension is broadcast when its
    size allows; otherwise Spark's adaptive skew handling splits the hot key.
    """
    dim = buildings if cols is None else buildings.select("building_id", *cols)
    return df.join(bounded_broadcast(dim, max_broadcast_bytes), "building_id", "left")


def with_tariffs(df: DataFrame, tariffs: DataFrame, how: str = "inner",
                 max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Attach ``valid_from`` and ``unit_price`` of every tariff whose period holds the date.

    Periods are inclusive on both ends. Overlapping periods give one row per
    matching tariff; with ``how="inner"`` unpriced rows drop. A small tariff
    table is broadcast and matched by energy plus a range condition. A large one
    is expanded to one row per day and joined on (energy, date), which hash
    partitions evenly instead of gathering each energy in one task.
    """
    t = tariffs.select(F.col("energy").alias("t_energy"), "valid_from", "valid_to", "unit_price")
    small = bounded_broadcast(t, max_broadcast_bytes)
    if small is not t:
        cond = ((F.col("energy") == F.col("t_energy"))
                & (F.col("date") >= F.col("valid_from")) & (F.col("date") <= F.col("valid_to")))
        out = df.join(small, cond, how)
    else:
        days = t.select("t_energy", "valid_from", "unit_price",
                        F.explode(F.sequence("valid_from", "valid_to")).alias("t_date"))
        cond = (F.col("energy") == F.col("t_energy")) & (F.col("date") == F.col("t_date"))
        out = df.join(days, cond, how).drop("t_date")
    return out.drop("t_energy", "valid_to")


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join on (municipality, ts_h); hours without weather keep NULL measures and
    are the ones whose ``has_weather`` is false.

    Keys are per municipality and hour, so no single key is large; this is a
    shuffle join planned (and re-planned with AQE) by Spark.
    """
    return _join_weather(df, weather.select(*WEATHER_COLUMNS))


def _join_weather(df: DataFrame, measures: DataFrame) -> DataFrame:
    w = measures.withColumn("_found", F.lit(True))
    return df.join(w, ["municipality", "ts_h"], "left").select("*", F.col("_found").isNotNull().alias("has_weather")).drop("_found")


def with_surroundings(df: DataFrame, buildings: DataFrame, weather: DataFrame,
                      deal_out: Callable[[DataFrame], DataFrame] | None = None,
                      max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Attach buildings and the weather at them (see :func:`with_buildings` and :func:`with_weather`).

    Weather too large for a broadcast is joined by a shuffle. Then only the municipality goes
    along with the readings; names and other attributes, which take most of the room, follow
    after it. ``deal_out`` is applied to the narrow rows after the last such shuffle.
    """
    deal_out = deal_out or (lambda rows: rows)
    measures = weather.select(*WEATHER_COLUMNS)
    small = bounded_broadcast(measures, max_broadcast_bytes)
    if small is not measures:
        return _join_weather(with_buildings(deal_out(df), buildings), small)
    places = buildings.select("building_id", "municipality").distinct()
    rows = deal_out(_join_weather(with_buildings(df, places), measures))
    sites = buildings.withColumnsRenamed({"building_id": "_id", "municipality": "_place"})
    same = (F.col("building_id") == F.col("_id")) & F.col("municipality").eqNullSafe(F.col("_place"))
    return rows.join(bounded_broadcast(sites), same, "left").drop("_id", "_place")


def complete_domain(df: DataFrame, key: str, values) -> DataFrame:
    """Exactly one row per listed key value, in order; absent values get NULL columns."""
    spark = df.sparkSession
    domain = spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{key} string, _pos int")
    return domain.join(df, key, "left").orderBy("_pos").drop("_pos")
