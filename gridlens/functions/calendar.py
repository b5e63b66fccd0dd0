"""Calendar columns derived from a reading's own date and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Meteorological seasons by month, with the names used in the published tables.
SEASON_BY_MONTH = {
    12: "Hiver", 1: "Hiver", 2: "Hiver",
    3: "Printemps", 4: "Printemps", 5: "Printemps",
    6: "Ete", 7: "Ete", 8: "Ete",
    9: "Automne", 10: "Automne", 11: "Automne",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(date_or_ts) -> Column:
    m = F.month(_col(date_or_ts))
    return (F.when(m.isin(12, 1, 2), "Hiver")
            .when(m.isin(3, 4, 5), "Printemps")
            .when(m.isin(6, 7, 8), "Ete")
            .when(m.isin(9, 10, 11), "Automne"))


def weekday(date_or_ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(date_or_ts))


def hour_key(date, hour) -> Column:
    """``timestamp_ntz`` of a date at a whole hour."""
    d = _col(date)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _col(hour),
                                F.lit(0), F.lit(0))


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add date, hour, year, month and weekday (Monday 0) of a timestamp column."""
    t = F.col(ts)
    return df.select("*", F.to_date(t).alias("date"), F.hour(t).alias("hour"),
                     F.year(t).alias("year"), F.month(t).alias("month"),
                     weekday(t).alias("weekday"))
