"""Readers and writers: input tables, raw files (CSV, TSV, JSON, ZIP),
Parquet datasets, catalog tables and JDBC."""
