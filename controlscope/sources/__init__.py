"""Sources and sinks: raw export tables, received CSV export files, and
report bundles written as CSV or Parquet datasets."""

from controlscope.sources.tables import read_table, missing_columns, require_columns
from controlscope.sources.csv_files import read_export_csv

__all__ = ["read_table", "missing_columns", "require_columns", "read_export_csv"]
