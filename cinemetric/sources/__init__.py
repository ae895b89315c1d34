"""Readers: Parquet tables by name, CSV files, and catalogue CSV held as lines."""

from cinemetric.sources.csv_files import read_csv, read_csv_quoted
from cinemetric.sources.tables import read_table

__all__ = ["read_csv", "read_csv_quoted", "read_table"]
