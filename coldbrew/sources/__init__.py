"""Readers and writers: declared-schema table reads, CSV and Parquet output."""

from coldbrew.sources.tables import (
    read_csv_declared,
    read_csv_inferred,
    read_declared,
    read_receipts,
    read_text_lines,
    read_weather,
    table_path,
)
from coldbrew.sources.writers import export_csv, export_stored, read_export, write_bucketed, write_parquet

__all__ = [
    "read_csv_declared",
    "read_csv_inferred",
    "read_declared",
    "read_receipts",
    "read_text_lines",
    "read_weather",
    "table_path",
    "export_csv",
    "export_stored",
    "read_export",
    "write_bucketed",
    "write_parquet",
]
