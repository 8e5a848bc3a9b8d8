"""Stored inputs (declared schemas, validated reads) and result sinks."""

from quarry.sources.sinks import publish, write_report, write_table
from quarry.sources.tables import day_columns, read_table, read_wide_days, table_path
from quarry.sources.text import read_csv, read_delimited

__all__ = ["read_table", "read_wide_days", "day_columns", "table_path", "write_table", "write_report", "publish", "read_csv",
           "read_delimited"]
