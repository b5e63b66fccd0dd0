"""Readers of the raw inputs and writers of the job outputs."""

from gridlens.sources.readers import RawInputs, read_csv, read_inputs, read_table
from gridlens.sources.sinks import TableStore, write_csv, write_parquet, write_partitioned

__all__ = ["RawInputs", "TableStore", "read_csv", "read_inputs", "read_table",
           "write_csv", "write_parquet", "write_partitioned"]
