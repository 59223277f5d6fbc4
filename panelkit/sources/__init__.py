"""Readers and writers: Parquet tables, positional registry text files, exported CSVs,
JSON response envelopes and guarded table writes."""

from panelkit.sources.files import (
    read_csv_with_preamble,
    read_odata,
    read_positional_csv,
    read_shards,
    read_table,
    select_by_position,
    split_lines,
)
from panelkit.sources.sinks import upsert_table, write_table
from panelkit.sources.tables import Tables

__all__ = [
    "Tables",
    "read_csv_with_preamble",
    "read_odata",
    "read_positional_csv",
    "read_shards",
    "read_table",
    "select_by_position",
    "split_lines",
    "upsert_table",
    "write_table",
]
