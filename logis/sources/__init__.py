"""Scans and sinks: the project's raw tables, CSV files, GeoJSON documents and parquet."""
