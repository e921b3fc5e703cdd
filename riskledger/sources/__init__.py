"""Readers and writers for Parquet tables, CSV files and commit-based tables."""
