"""Readers and writers: typed table scans, the hex-text export, report files."""

from calltally.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
