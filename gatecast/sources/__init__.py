"""Readers for Parquet tables, CSV files and live feeds."""
