"""Readers and writers: Parquet tables, raw text, CSV and TSV files, and table sinks."""

from reelwise.sources.tables import read_table
from reelwise.sources.sinks import overwrite_partitions, write_table

__all__ = [
    "overwrite_partitions",
    "read_table",
    "write_table",
]
