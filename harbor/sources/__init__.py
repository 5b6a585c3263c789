"""Readers and writers for the raw tables and the tables the jobs produce."""

from harbor.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "table_path"]
