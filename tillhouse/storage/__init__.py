"""Parquet tables that commit their rows and load cursor atomically."""
