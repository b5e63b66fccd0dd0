"""Small hand-made inputs with the declared raw schemas."""

import datetime as dt

from gridlens.schemas import BUILDINGS, READINGS_RAW, TARIFFS, WEATHER_RAW

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """rows: (building_id, ts_raw, energy, value_raw[, unit[, received_at]])."""
    full = []
    for r in rows:
        b, ts, e, v = r[:4]
        unit = r[4] if len(r) > 4 else ("m3" if e == "eau" else "kWh")
        rec = r[5] if len(r) > 5 else T0
        full.append((b, ts, e, v, unit, rec))
    return spark.createDataFrame(full, READINGS_RAW)


def weather(spark, rows):
    """rows: (municipality, ts_raw, temperature, humidity, solar, wind, rain)."""
    return spark.createDataFrame(rows, WEATHER_RAW)


def buildings(spark, rows):
    return spark.createDataFrame(rows, BUILDINGS)


def tariffs(spark, rows=None):
    d = dt.date
    rows = rows or [
        (d(2023, 1, 1), d(2023, 6, 30), "electricite", 0.18),
        (d(2023, 7, 1), d(2023, 12, 31), "electricite", 0.20),
        (d(2023, 1, 1), d(2023, 12, 31), "gaz", 0.09),
        (d(2023, 1, 1), d(2023, 12, 31), "eau", 3.5),
        (d(2024, 1, 1), d(2024, 12, 31), "electricite", 0.22),
        (d(2024, 1, 1), d(2024, 12, 31), "gaz", 0.12),
        (d(2024, 12, 16), d(2024, 12, 31), "gaz", 0.10),
        (d(2024, 1, 1), d(2024, 12, 31), "eau", 3.75),
    ]
    return spark.createDataFrame(rows, TARIFFS)
