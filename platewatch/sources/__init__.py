"""Scans of the landed pages and the report table, and the Parquet sinks."""
