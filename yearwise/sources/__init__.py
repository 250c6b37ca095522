"""Readers: Parquet tables, uploaded CSV files and views derived from order lines."""
