"""Readers and writers: Parquet tables, landed JSON, CSV, versioned folders and JDBC."""
