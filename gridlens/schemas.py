"""Declared schemas of the raw inputs. Dirty columns are kept as text."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BUILDINGS = StructType([
    StructField("building_id", StringType(), False),
    StructField("name", StringType(), True),
    StructField("building_type", StringType(), True),
    StructField("municipality", StringType(), True),
    StructField("area_m2", IntegerType(), True),
    StructField("year_built", IntegerType(), True),
    StructField("rating", StringType(), True),
    StructField("occupants", IntegerType(), True),
])

READINGS_RAW = StructType([
    StructField("building_id", StringType(), True),
    StructField("ts_raw", StringType(), True),
    StructField("energy", StringType(), True),
    StructField("value_raw", StringType(), True),
    StructField("unit", StringType(), True),
    StructField("received_at", TimestampType(), True),
])

WEATHER_RAW = StructType([
    StructField("municipality", StringType(), True),
    StructField("ts_raw", StringType(), True),
    StructField("temperature", StringType(), True),
    StructField("humidity", DoubleType(), True),
    StructField("solar", DoubleType(), True),
    StructField("wind", DoubleType(), True),
    StructField("rain", DoubleType(), True),
])

TARIFFS = StructType([
    StructField("valid_from", DateType(), True),
    StructField("valid_to", DateType(), True),
    StructField("energy", StringType(), True),
    StructField("unit_price", DoubleType(), True),
])

RAW_TABLES = {
    "buildings": BUILDINGS,
    "readings_raw": READINGS_RAW,
    "weather_raw": WEATHER_RAW,
    "tariffs": TARIFFS,
}

ENERGIES = ("electricite", "gaz", "eau")
