"""Readers and writers for Parquet and CSV tables, source files, append-only tables and JSON records."""
