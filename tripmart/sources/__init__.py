"""Readers and writers for Parquet directories, SQL databases, HTTP APIs and the warehouse."""
