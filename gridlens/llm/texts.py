"""Runs a plain function over whole texts inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.llm.arrays import bound_batches


def map_texts(docs: DataFrame, columns: list[str], text: str, function: Callable[[str], tuple],
              fields: str) -> DataFrame:
    """``row`` (a struct of ``columns``) and the ``fields`` (a DDL string) that
    ``function`` returns for each text. A null text is passed as an empty one."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(StructType(schema.fields[1:])).types
        for batch in batches:
            found = [function(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([x[i] for x in found], t) for i, t in enumerate(types)]],
                names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def spell(spans: Iterable[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
