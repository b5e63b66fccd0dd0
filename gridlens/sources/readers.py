"""Scans of the four raw inputs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.schemas import RAW_TABLES


@dataclass(frozen=True)
class RawInputs:
    """The raw tables of one data set, as lazy DataFrames."""

    buildings: DataFrame
    readings_raw: DataFrame
    weather_raw: DataFrame
    tariffs: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet scan with a declared schema (no inference, columns in declared order)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    A large input arrives in many files and row groups and is left alone; a
    file written as one row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read ``buildings``, ``readings_raw``, ``weather_raw`` and ``tariffs`` from a folder.

    The two fact inputs are spread over all cores when their scan has fewer splits.
    """
    tables = {name: read_table(spark, table_path(data_dir, name), schema)
              for name, schema in RAW_TABLES.items()}
    for name in ("readings_raw", "weather_raw"):
        tables[name] = spread_scan(tables[name])
    return RawInputs(**tables)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV scan. With ``null_tokens`` (e.g. ``("", "NA", "N/A", "null")``)
    those exact texts in string columns become NULL."""
    reader = spark.read.option("header", True)
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
    if null_tokens:
        df = df.select(*[
            F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
    return df
