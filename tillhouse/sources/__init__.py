"""Readers and writers: Parquet, CSV, JDBC, SQL scripts and generated sample data."""
