"""Readers and writers: stored tables, landed CSV lines, published tables and reports."""

from cardrisk.sources.sinks import export_csv, publish_table, read_published
from cardrisk.sources.tables import read_table

__all__ = ["export_csv", "publish_table", "read_published", "read_table"]
