"""Parquet tables with atomic insert, update and merge operations."""
