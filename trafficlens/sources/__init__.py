"""Readers: text, delimited text, JSON, CSV, Parquet, catalog and JDBC."""
