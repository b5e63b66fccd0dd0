"""A table whose dates are replaced one by one, as a stream or job updates them.

A change writes the new rows of the dates it touches into a folder of its own and then
publishes which folder holds each date now. Readers take the newest complete list, so they
see a change as a whole or not at all, and nothing that was written is ever overwritten.
The list also names the last change merged, which makes a repeated one harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.sources.sinks import TableStore

_PLACES = "date date, version string, change long"


class DatedTable:
    """Rows of ``schema``, which has a ``date``, below one root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._store = TableStore(spark, self.root)

    def _places(self) -> list:
        """Folder and change of each date that has rows, and one row without a date for the last change."""
        path = self._store.latest("dates")
        return self.spark.read.schema(_PLACES).parquet(path).collect() if path else []

    def last_change(self) -> int:
        """Number of the last change merged, -1 before the first."""
        return max((p.change for p in self._places()), default=-1)

    def dates_of(self, change: int) -> list[dt.date]:
        """Dates whose rows come from a change."""
        return [p.date for p in self._places() if p.date and p.change == change]

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The current rows, of all dates or of the given ones."""
        wanted = None if dates is None else set(dates)
        paths = [f"{self.root}/rows/version={p.version}/date={p.date}" for p in self._places()
                 if p.date and (wanted is None or p.date in wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/rows").parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, dates: Iterable[dt.date], change: int) -> None:
        """Make ``rows`` all there is on ``dates``; dates without rows become empty."""
        version = f"{change:012d}-{uuid.uuid4().hex[:8]}"
        path, touched = f"{self.root}/rows/version={version}", set(dates)
        rows.write.partitionBy("date").parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path).select("date").distinct().collect()
        places = [(p.date, p.version, p.change) for p in self._places() if p.date and p.date not in touched]
        places += [(r.date, version, change) for r in written]
        self._store.write(self.spark.createDataFrame([*places, (None, None, change)], _PLACES), "dates", single_file=True)


def spread(rows: DataFrame, n_rows: int, n_dates: int, by: Iterable[str], rows_per_file: int = 2_000_000) -> DataFrame:
    """``rows`` dealt out for writing by date, with ``_bucket``: large dates go to several tasks."""
    files = 1 + n_rows // (rows_per_file * max(1, n_dates))
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(files))).repartition("date", "_bucket")
