"""Typed sources (parquet, JDBC, rule sheets) and sinks (run copies, reports, tables)."""

from .tables import Tables, conform, read_jdbc, read_score_table, read_table, scan_calendar

__all__ = ["Tables", "conform", "read_jdbc", "read_score_table", "read_table", "scan_calendar"]
