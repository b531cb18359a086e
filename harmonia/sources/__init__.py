"""Readers and writers: staging tables, delimited feeds, JDBC, exports."""

from harmonia.sources.tables import Staging, read_table

__all__ = ["Staging", "read_table"]
