"""Reading raw exports and storing/reading pipeline tables."""

from bazaarflow.sources.exports import conform, read_csv, read_export, read_raw
from bazaarflow.sources.tables import TableStore, read_table, save_table, sql_in_namespace

__all__ = ["TableStore", "conform", "read_csv", "read_export", "read_raw", "read_table", "save_table", "sql_in_namespace"]
