"""Readers and writers for Parquet tables, CSV files, feed APIs and their responses."""
